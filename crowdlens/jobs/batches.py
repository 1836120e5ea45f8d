"""Jobs that load post batches from any crawler, or whole tables, into a store or a database."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from crowdlens.operators.merging import post_changes, profile_changes
from crowdlens.operators.skew import with_running_values
from crowdlens.sinks.database import POST_TABLE_SPEC, PROFILE_TABLE_SPEC, Database
from crowdlens.sinks.store import Store
from crowdlens.sources.dictionary import DEFAULT_TOPICS, Topics


def split_by_cycle(df: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split rows into at most `num_chunks` similarly sized chunks of whole cycles, oldest first."""
    if num_chunks < 2:
        return [df]
    quantiles = [index / num_chunks for index in range(1, num_chunks)]
    boundaries = sorted(
        set(df.agg(percentile_approx("cycle_id", quantiles)).first()[0] or [])
    )
    chunks, remaining = [], df
    for boundary in boundaries:
        chunks.append(remaining.filter(col("cycle_id") <= boundary))
        remaining = df.filter(col("cycle_id") > boundary)
    return [*chunks, remaining]


def get_oldest_half(cycles: DataFrame) -> DataFrame:
    """Return the oldest half of the finished cycles, rounded up."""
    finished = cycles.dropna(subset="finished_at")
    ranked = with_running_values(finished, [], ["cycle_id"], sums={"earlier": lit(1)})
    return ranked.filter(2 * col("earlier") < finished.count()).drop("earlier")


def upsert_posts(store: Store, fetched_posts: DataFrame, commits: int = 2) -> None:
    """Tag the batches and upsert them into the post table. A failure loses at most one commit."""
    for chunk in split_by_cycle(fetched_posts, commits):
        store.post_table.append(post_changes(chunk))


def upsert_profiles(
    store: Store,
    fetched_posts: DataFrame,
    topics: Topics = DEFAULT_TOPICS,
    commits: int = 2,
) -> None:
    """Build scored profiles from the batches and upsert them into the profile table."""
    for chunk in split_by_cycle(fetched_posts, commits):
        store.profile_table.append(profile_changes(chunk, topics))


def deliver_tables(database: Database, posts: DataFrame, profiles: DataFrame) -> None:
    """Upsert whole tables that have one row per key, creating any missing target tables."""
    database.create_tables()
    database.upsert(POST_TABLE_SPEC, posts)
    database.upsert(PROFILE_TABLE_SPEC, profiles)


def deliver_batches(
    database: Database, fetched_posts: DataFrame, topics: Topics = DEFAULT_TOPICS
) -> None:
    """Upsert any number of cycles, aggregating them in Spark first so each key is sent once."""
    deliver_tables(
        database, post_changes(fetched_posts), profile_changes(fetched_posts, topics)
    )


def import_tables(database: Database, store: Store) -> None:
    """Initialize a store from a database's two tables. Existing store tables are left unchanged."""
    posts = database.read(POST_TABLE_SPEC)
    profiles = database.read(PROFILE_TABLE_SPEC)
    store.create_posts(posts)
    store.create_profiles(profiles)
