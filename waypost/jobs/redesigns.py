"""Jobs that recover from site redesigns that break the extraction markers."""

from pyspark.sql import DataFrame, SparkSession

from waypost.functions.markup import DEFAULT_MARKERS, Markers
from waypost.plans import marker_learning
from waypost.sources.editions import publish
from waypost.sources.tables import read_table
from waypost.workspace import materialize


def learn_extraction_markers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_examples: int = 2,
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Learn each redesigned site's new name and address markers, and write ``learned_markers``."""
    field_status = marker_learning.field_extraction_status(
        read_table(spark, data_dir, "crawl_pages"), markers
    )
    learned_markers = marker_learning.learned_markers(
        field_status, min_examples, markers
    )
    return publish(learned_markers, out_dir, "learned_markers")


def recover_redesigned_pages(
    spark: SparkSession,
    data_dir: str,
    min_examples: int = 2,
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Extract names and addresses missed after a redesign, using each site's learned markers.

    ``is_new`` flags values that were not the final extracted value of any earlier fetch of the page.
    """
    field_status = marker_learning.field_extraction_status(
        read_table(spark, data_dir, "crawl_pages"), markers
    )
    learned_markers = materialize(
        marker_learning.learned_markers(field_status, min_examples, markers)
    )
    return marker_learning.recover_fields(field_status, learned_markers)
