"""Topic modelling and word similarity over post text, for extending a topic dictionary."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    posexplode_outer,
    shiftrightunsigned,
    size,
    sqrt,
    xxhash64,
)

from crowdlens.functions.text import keyword_tokens, post_text
from crowdlens.operators.pairs import to_directed_edges
from crowdlens.operators.skew import join_lookup, top_n_per_group
from crowdlens.session import materialize, materialize_as_table

# Pseudo-count added to each word, split across topics like the whole corpus, to smooth rare words.
_PRIOR_TOKEN_COUNT = 10
# Approximate number of tokens per block of posts. A task holds one block at a time.
_TOKENS_PER_BLOCK = 4_000_000


def discover_topics(
    posts: DataFrame,
    topics: int = 12,
    keywords: int = 15,
    passes: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Return candidate dictionary topics, with their keywords and number of assigned posts.

    Each post is modelled as drawing half its distinct words from one topic and half from a
    background distribution. Expectation-maximisation fits this mixture in `passes` iterations over
    all posts and words. The model is a table with one row per word, so vocabulary size is not
    limited. Each pass shuffles a word's row once per block containing it, regardless of frequency.

    A keyword's `weight` is its probability in the topic times the topic's share of its occurrences,
    which down-weights words that are common to all topics.
    """
    blocks, block_vocab = _build_post_blocks(posts)
    topic_cols = [f"topic_{index}" for index in range(topics)]
    model = block_vocab.select("word").distinct()
    lifts = [
        -log(_hash_to_uniform(col("word"), lit(name), lit(seed))) for name in topic_cols
    ]
    for _ in range(passes):
        word_scores = model.select("word", *map(log1p, lifts)).toDF("word", *topic_cols)
        expected_counts = materialize_as_table(
            _compute_expected_counts(
                blocks, join_lookup(block_vocab, word_scores, ["word"]), topic_cols
            )
            .groupBy("word")
            .agg(*(F.sum(name).alias(name) for name in topic_cols))
            .withColumn("uses", sum(map(col, topic_cols)))
        )
        model = expected_counts.filter(isnotnull("word"))
        totals = [
            1 + (total or 0) for total in model.agg(*map(F.sum, topic_cols)).first()
        ]
        lifts = [
            (col(name) * (sum(totals) / total) + _PRIOR_TOKEN_COUNT)
            / (col("uses") + _PRIOR_TOKEN_COUNT)
            for name, total in zip(topic_cols, totals)
        ]

    weights = (
        col(name) ** 2 / total / col("uses") for name, total in zip(topic_cols, totals)
    )
    keyword_weights = model.select(
        col("word").alias("keyword"),
        posexplode(array(*weights)).alias("topic_no", "weight"),
    )
    post_counts = posexplode(array(*topic_cols).cast("array<bigint>"))
    topic_sizes = expected_counts.filter(isnull("word")).select(
        post_counts.alias("topic_no", "topic_posts")
    )
    return (
        top_n_per_group(
            keyword_weights,
            ["topic_no"],
            [desc("weight"), "keyword"],
            keywords,
            "keyword_rank",
        )
        .join(topic_sizes, "topic_no", "left")
        .select("topic_no", "keyword_rank", "keyword", "weight", "topic_posts")
    )


def _hash_to_uniform(*values: Column) -> Column:
    """Hash the values to a number in (0, 1]."""
    return (shiftrightunsigned(xxhash64(*values), 11) + 1) / 2.0**53


def _build_post_blocks(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash-partition non-empty posts into blocks. Return the blocks and each `block`'s vocabulary.

    Each post is encoded as `slots`, the indices of its words in its block's sorted vocabulary.
    """
    words = array_distinct(keyword_tokens(post_text())).alias("words")
    tokenized = materialize_as_table(posts.dropna(subset="id").select("id", words))
    num_tokens = tokenized.agg(F.sum(size("words"))).first()[0] or 0
    num_blocks = max(
        posts.sparkSession.sparkContext.defaultParallelism,
        -(-num_tokens // _TOKENS_PER_BLOCK),
    )
    block_id = pmod(xxhash64("id"), lit(num_blocks))
    bucketed = tokenized.filter(size("words") > 0).withColumn("block", block_id)

    def encode_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        words = pc.list_flatten(block["words"])
        word_idx = pc.index_in(words, pc.unique(words).sort()).combine_chunks()
        # Rows with the same id are merged into one post.
        last_row_idx = (
            pc.run_end_encode(block["id"].combine_chunks()).run_ends.to_numpy() - 1
        )
        end_offsets = np.cumsum(pc.list_value_length(block["words"]))[last_row_idx]
        encoded_posts = pa.ListArray.from_arrays(np.append(0, end_offsets), word_idx)
        return pa.table(
            {"block": block["block"][: len(encoded_posts)], "slots": encoded_posts}
        )

    blocks = bucketed.groupBy("block").applyInArrow(
        encode_block, "block long, slots array<int>"
    )
    block_vocab = (
        bucketed.repartition("block")
        .select("block", explode("words").alias("word"))
        .distinct()
    )
    return materialize_as_table(blocks), materialize_as_table(block_vocab)


def _compute_expected_counts(
    blocks: DataFrame, word_scores: DataFrame, topic_cols: list[str]
) -> DataFrame:
    """Run the E-step per block: sum the topic posteriors of the posts containing each `word`.

    `word_scores` holds a word's contribution to each topic's log odds, for every block containing
    it. One extra row per block, with a null word, counts the posts by their most likely topic.
    """

    def run_e_step(block: pa.Table, vocab: pa.Table) -> pa.Table:
        vocab = vocab.sort_by("word")
        word_idx = pc.list_flatten(block["slots"]).to_numpy()
        lengths = pc.list_value_length(block["slots"]).to_numpy()
        start_offsets = np.cumsum(lengths) - lengths
        logits = np.array(
            [
                np.add.reduceat(vocab[name].to_numpy()[word_idx], start_offsets)
                for name in topic_cols
            ]
        )
        posteriors = np.exp(logits - logits.max(axis=0), out=logits)
        posteriors /= posteriors.sum(axis=0)
        topic_sizes = np.bincount(posteriors.argmax(axis=0), minlength=len(topic_cols))
        expected_counts = (
            np.bincount(word_idx, np.repeat(posterior, lengths))
            for posterior in posteriors
        )
        words = pa.chunked_array(
            [*vocab["word"].chunks, pa.nulls(1, vocab["word"].type)]
        )
        return pa.table(
            [words, *map(np.append, expected_counts, topic_sizes)],
            ["word", *topic_cols],
        )

    output_schema = ", ".join(
        ["word string", *(f"{name} double" for name in topic_cols)]
    )
    return (
        blocks.groupBy("block")
        .cogroup(word_scores.groupBy("block"))
        .applyInArrow(run_e_step, output_schema)
    )


def word_vectors(posts: DataFrame, window: int = 4, min_count: int = 3) -> DataFrame:
    """Build sparse unit vectors for the posts' keywords, as (word, context, weight) rows.

    A word's contexts are the words that co-occur within `window` keywords at least `min_count`
    times, weighted by positive pointwise mutual information (PPMI). Such vectors match word2vec on
    similarity tasks (Levy and Goldberg, 2014), and they are count-based, so the vocabulary need not
    fit on one machine.
    """
    word, context = col("word"), col("context")
    cooccurrences = (
        posts.select(keyword_tokens(post_text()).alias("words"))
        .select("words", posexplode_outer("words").alias("index", "word"))
        .select(
            word, explode(F.slice("words", col("index") + 2, window)).alias("context")
        )
        .filter(word != context)
        .groupBy(least(word, context).alias("a"), greatest(word, context).alias("b"))
        .count()
    )
    counts = to_directed_edges(materialize_as_table(cooccurrences)).toDF(
        "word", "context", "together"
    )
    total = F.sum("together").cast("double").alias("total")
    totals = materialize(counts.groupBy("word").agg(total))
    pairs = counts.filter(col("together") >= min_count)
    for join_key in ("word", "context"):
        pairs = join_lookup(
            pairs, totals.toDF(join_key, f"{join_key}_total"), [join_key]
        )
    expected_count = (
        col("word_total") * col("context_total") / totals.agg(F.sum("total")).scalar()
    )
    pmi = log(col("together") / expected_count).alias("pmi")
    positive_pmi = materialize_as_table(
        pairs.select(word, context, pmi).filter("pmi > 0")
    )
    norms = positive_pmi.groupBy("word").agg(
        sqrt(F.sum(col("pmi") ** 2)).alias("length")
    )
    return join_lookup(positive_pmi, norms, ["word"]).select(
        word, context, (col("pmi") / col("length")).alias("weight")
    )


def keyword_neighbours(
    posts: DataFrame, keywords: DataFrame, limit: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the nearest neighbours, by cosine similarity, of each `keywords` word with a vector."""
    vectors = materialize_as_table(word_vectors(posts, min_count=min_count))
    query_vectors = vectors.join(keywords, "word", "semi")
    similarities = (
        join_lookup(
            vectors.toDF("neighbour", "context", "weight"),
            query_vectors.toDF("keyword", "context", "keyword_weight"),
            ["context"],
            "inner",
        )
        .filter(col("keyword") != col("neighbour"))
        .groupBy("keyword", "neighbour")
        .agg(
            F.round(F.sum(col("weight") * col("keyword_weight")), 9).alias("similarity")
        )
    )
    sort_keys = [desc("similarity"), "neighbour"]
    return top_n_per_group(
        similarities, ["keyword"], sort_keys, limit, "neighbour_rank"
    ).select("keyword", "neighbour_rank", "neighbour", "similarity")
