"""Jobs with many steps need nothing that an executor held before."""

import pytest

from tests.compare import assert_matches_definition
from waypost.jobs import build, geography, links
from waypost.streaming import geocoding


def simulate_executor_loss(spark):
    """Forget all shuffle output and cached blocks, as Spark does when their executor dies."""
    context = spark.sparkContext._jsc
    environment = context.sc().env()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for cached_id in context.getPersistentRDDs():
        environment.blockManager().master().removeRdd(cached_id, True)


@pytest.mark.parametrize(
    "job",
    [
        build.build_catalog_through_files,
        geography.merge_duplicate_attractions,
        links.rank_attractions_by_links,
        geocoding.stream_geocoder_health,
    ],
)
def test_an_executor_is_lost_before_every_write(spark, data_root, monkeypatch, job):
    frame_type = type(spark.range(0))
    data_dir = f"{data_root}/sf0.001"
    writer = frame_type.write.fget

    def writer_after_a_loss(frame):
        simulate_executor_loss(spark)
        return writer(frame)

    monkeypatch.setattr(frame_type, "write", property(writer_after_a_loss))
    result = job(spark, data_dir)
    simulate_executor_loss(spark)
    assert_matches_definition(result, data_dir, job.__name__)
