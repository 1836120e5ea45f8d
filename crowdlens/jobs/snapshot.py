"""Plain Parquet snapshots of the stored tables, laid out for reports and lookups.

Rows are sorted by source and time across and within files. Parquet's min/max statistics then
enable data skipping: a filter on those columns skips the files that cannot match.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from crowdlens.operators.signals import refresh_recency
from crowdlens.schemas import PROFILE
from crowdlens.sources.dataset import Dataset


def snapshot_posts(posts: DataFrame, output: Dataset) -> None:
    """Write the post table to `stored_posts`, which must not exist in `output` yet."""
    posts.orderBy("source", "created_at", "id").write.parquet(
        output.path("stored_posts")
    )


def snapshot_profiles(
    profiles: DataFrame, output: Dataset, as_of: datetime | None = None
) -> None:
    """Write the profile table to `stored_profiles`, recomputing recency at `as_of` if given."""
    ordered = profiles.orderBy("source", "last_seen", "username")
    snapshot = refresh_recency(ordered, as_of) if as_of else ordered
    snapshot.select(*PROFILE.names).write.parquet(output.path("stored_profiles"))
