"""Jobs that validate and decode landed API responses without modifying the store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from crowdlens.operators.ingest import (
    STORY_LIMIT,
    decode_cycles,
    get_finished_cycle_ids,
    filter_to_cycles,
    build_post_batches,
)
from crowdlens.operators.responses import decode_responses, is_ok, filter_rejected
from crowdlens.schemas import RESPONSE
from crowdlens.session import TEXT_CODEC, materialize_as_table
from crowdlens.sources.dataset import Dataset


def split_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate responses, write them with their validation result, and return the written rows.

    Valid responses go to the `outcome=accepted` partition and the rest to `outcome=rejected`, in a
    single pass. `output_dir` must not exist yet.
    """
    validated = decode_responses(responses.distinct()).select(
        *RESPONSE.names,
        "verdict",
        "entries",
        when(is_ok(), "accepted").otherwise("rejected").alias("outcome"),
    )
    validated.write.partitionBy("outcome").parquet(output_dir)
    return responses.sparkSession.read.schema(validated.schema).parquet(output_dir)


def decode_and_materialize(responses: DataFrame, cycle_ids: DataFrame) -> DataFrame:
    """Decode the cycles' responses and materialize them with one column per response kind.

    Column pruning then lets each consumer read only what it needs. The raw payload is kept only
    for rejected responses.
    """
    decoded = decode_cycles(responses, cycle_ids)
    pruned = decoded.withColumn("payload", when(~is_ok(), col("payload")))
    return materialize_as_table(pruned, compression=TEXT_CODEC)


def ingest(
    dataset: Dataset,
    output_dir: str,
    story_limit: int = STORY_LIMIT,
    extra_sources: Sequence[DataFrame] = (),
) -> DataFrame:
    """Write the finished cycles' batches and rejected responses, and return the written batches.

    Batches go to `<output_dir>/fetched_posts.parquet`, so other jobs can use the directory as input.
    """
    output = Dataset(dataset.spark, output_dir)
    cycle_ids = get_finished_cycle_ids(dataset.read("crawl_cycles"))
    decoded = decode_and_materialize(dataset.read("api_responses"), cycle_ids)
    extra_batches = [filter_to_cycles(source, cycle_ids) for source in extra_sources]
    batches = build_post_batches(decoded, dataset.targets(), story_limit, extra_batches)
    filter_rejected(decoded).write.parquet(output.path("rejected_responses"))
    batches.write.parquet(output.path("fetched_posts"))
    return output.read("fetched_posts")
