"""Group spelling variants by mapping rare words to a much more frequent word at edit distance 1.

Neighbours are found by traversing tries stored as tables. A state (word, position, node, edits)
means that the word's prefix before `position` reaches `node` with that many edits. At each level,
states are joined to the outgoing edges of their nodes, and those that reach the end of another word
with exactly one edit are neighbours. Three optimizations keep the frontier small:

- There is one trie per word length. A word searches the trie for its own length (substitutions) and
  the one for its length minus 1 (deletions). An insertion is a deletion from the other word.
- One edit leaves half of a word intact (Mihov and Schulz, 2004). Each trie is stored forwards and
  backwards, and traversal starts at the word's midpoint, skipping the dense upper levels.
- Edges are path-compressed, so the number of levels depends on branching rather than word length.

A node has at most one edge per letter, so no level needs a pairwise join of the words at a node.
"""

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    reverse,
    shiftright,
    split,
    startswith,
    struct,
    substr,
    when,
    zip_with,
)

from crowdlens.functions.columns import (
    ColumnOrName,
    with_pushdown_barrier,
    null_to_zero,
)
from crowdlens.llm.rows import lower_ascii, write_step
from crowdlens.operators.skew import join_lookup

# ASCII and Latin-1 letters. The range also includes the multiplication and division signs.
LATIN_LETTER = "[A-Za-zÀ-ÿ]"

# A trie node is identified by its direction, word length and prefix.
_NODE_KEY = ["backward", "size", "node"]


def extract_letter_runs(
    text: ColumnOrName, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> Column:
    """Return the maximal runs of at least `min_length` letters, or null for null input."""
    return regexp_extract_all(text, lit(f"{letter_pattern}{{{min_length},}}"), 0)


def explode_words(
    docs: DataFrame, text: str = "text", min_length: int = 1
) -> DataFrame:
    """Return one row per `word` occurrence in the texts, with A-Z lowercased."""
    runs_df = docs.select(explode(extract_letter_runs(text, min_length)).alias("run"))
    return runs_df.select(lower_ascii("run").alias("word"))


def count_words(
    occurrences_df: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Count each `word` of at least `min_length` code points, keeping counts `n` >= `min_count`."""
    return (
        occurrences_df.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(when(col("n") >= min_count, length("word") >= min_length))
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the common prefix length of two strings. Neither may be a prefix of the other."""
    char_matches = zip_with(split(left, ""), split(right, ""), lambda x, y: x == y)
    first_differs = F.left(left, lit(1)) != F.left(right, lit(1))
    return (
        when(first_differs, 0)
        .otherwise(array_position(char_matches, False) - 1)
        .cast("int")
    )


def _build_initial_states(words_df: DataFrame) -> DataFrame:
    """Start each word at its midpoint in four tries: its length and one less, in both directions."""
    tries = [
        struct(
            lit(backward).alias("backward"), (length("word") - deletions).alias("size")
        )
        for backward in (False, True)
        for deletions in (0, 1)
    ]
    backward, size = col("backward"), col("size")
    midpoint = least(shiftright(size + backward.cast("int"), 1), size - 1)
    return (
        words_df.select("word", inline(array(*tries)))
        .filter(size > 0)
        .withColumns(
            {"word": _oriented_word("word"), "position": midpoint, "edits": lit(0)}
        )
        .withColumn("node", F.left("word", "position"))
    )


def _oriented_word(word: str) -> Column:
    return when(col("backward"), reverse(word)).otherwise(col(word))


def _remaining_suffix() -> Column:
    return substr("word", col("position") + 1)


def _edges(states: DataFrame) -> DataFrame:
    """Build this level's edges, whose `label` leads from a node to the next branch or word end.

    A trie's own words are the states with no edits and a matching length. Among suffixes with the
    same first letter, the common prefix of the minimum and maximum is shared by all of them.
    """
    min_suffix = col("least")
    max_suffix = col("greatest")
    common_prefix = F.left(min_suffix, _common_prefix_length(min_suffix, max_suffix))
    return (
        states.filter((col("edits") == 0) & (length("word") == col("size")))
        .groupBy(*_NODE_KEY, F.left(_remaining_suffix(), lit(1)))
        .agg(
            F.min(_remaining_suffix()).alias("least"),
            F.max(_remaining_suffix()).alias("greatest"),
        )
        .select(
            *_NODE_KEY,
            when(min_suffix == max_suffix, min_suffix)
            .otherwise(common_prefix)
            .alias("label"),
        )
    )


def _advance_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state along every viable edge, applying its one edit at the first mismatch.

    Self-matches are dropped, so every remaining state is either still active or a neighbour match.
    """
    suffix = col("rest")
    label = col("label")
    edits = col("edits")
    length_diff = col("spare")
    mismatch = col("mismatch")
    matches_exactly = startswith(suffix, label)
    # Delete the mismatched letter if the word is longer than the trie's words; otherwise substitute.
    matches_after_edit = startswith(
        substr(suffix, mismatch + 2), substr(label, mismatch + 2 - length_diff)
    )
    edit_cost = mismatch.isNotNull().cast("int")
    return (
        join_lookup(states, edges, _NODE_KEY, "inner")
        .withColumns(
            {"rest": _remaining_suffix(), "spare": length("word") - col("size")}
        )
        .filter(matches_exactly | (edits == 0))
        .withColumn(
            "mismatch",
            with_pushdown_barrier(
                when(~matches_exactly, _common_prefix_length(suffix, label))
            ),
        )
        .filter(mismatch.isNull() | matches_after_edit)
        .withColumns(
            {
                "node": concat("node", label),
                "position": col("position") + length(label) + edit_cost * length_diff,
                "edits": edits + edit_cost,
            }
        )
        .filter(col("node") != col("word"))
        .select(*states.columns)
    )


def find_one_edit_pairs(words_df: DataFrame) -> DataFrame:
    """Return (`word`, `near`) pairs that differ by one inserted, deleted or substituted code point.

    Each pair appears once per direction, even with duplicate rows. Null and empty words are ignored.
    """
    states = _build_initial_states(words_df)
    match_dfs = []
    at_word_end = length("node") == col("size")
    while not match_dfs or not states.isEmpty():
        next_states = write_step(_advance_states(states, _edges(states)))
        # A state that finishes with no edits has one trailing letter, which counts as a deletion.
        match_dfs.append(next_states.filter(at_word_end))
        states = next_states.filter(~at_word_end)
    directed_pairs = (
        struct(
            _oriented_word(word).alias("word"), _oriented_word(neighbour).alias("near")
        )
        for word, neighbour in permutations(["word", "node"])
    )
    return (
        reduce(DataFrame.union, match_dfs)
        .select(inline(array(*directed_pairs)))
        .distinct()
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each word's chain of preferred forms to its root using pointer jumping."""
    roots_df = forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        next_hop_df = roots_df.select(
            col("word").alias("root"), col("root").alias("further")
        )
        joined_df = write_step(join_lookup(roots_df, next_hop_df, ["root"]))
        roots_df = joined_df.select("word", coalesce("further", "root").alias("root"))
        if joined_df.dropna(subset="further").isEmpty():
            return roots_df


def group_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """Map each `word` with count `n` to its preferred `form` and the `root` of its variant group.

    `form` is the most frequent neighbour at edit distance 1, with ties broken by code-point order,
    provided it is at least `ratio` times as frequent; otherwise `form` and its count `form_n` are
    null. `root` is the last word in the chain of forms, and `n_near` is the number of neighbours.

    Counts of duplicate words are summed. Rows with a null or empty word, or without a positive
    count, are dropped, and other columns are ignored. Words may be of any length.
    """
    if ratio <= 1:
        raise ValueError(
            "the ratio must be above 1, or two words could be each other's form"
        )
    valid_df = counts.filter((col("word") != "") & (col("n") > 0))
    words_df = write_step(valid_df.groupBy("word").agg(F.sum("n").alias("n")))
    neighbour_stats_df = (
        join_lookup(
            find_one_edit_pairs(words_df), words_df.toDF("near", "near_n"), ["near"]
        )
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            F.min(struct(-col("near_n"), "near", "near_n")).alias("commonest"),
        )
    )
    meets_ratio = col("commonest.near_n") >= ratio * col("n")
    forms = write_step(
        words_df.join(neighbour_stats_df, "word", "left").select(
            "word",
            when(meets_ratio, col("commonest.near")).alias("form"),
            "n",
            null_to_zero("n_near").alias("n_near"),
            when(meets_ratio, col("commonest.near_n")).alias("form_n"),
        )
    )
    return forms.join(_resolve_roots(forms), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
