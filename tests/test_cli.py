import pytest

from tests.compare import rows
from tests.samples import write_tables
from waypost.cli import build_parser, main


def test_cli_options_match_job_parameters():
    def parse_job_args(*args):
        return build_parser().parse_args([args[0], "data", *args[1:]])

    assert parse_job_args(
        "build_catalog", "--carry-forward", "--out-dir", "out"
    ).carry_forward
    assert parse_job_args("map_tile_counts", "--zooms", "2", "3").zooms == [2, 3]
    assert (
        parse_job_args("stream_crawl_runs", "--files-per-batch", "2").files_per_batch
        == 2
    )
    assert (
        parse_job_args("approx_similar_names", "--min-similarity", "0.8").min_similarity
        == 0.8
    )
    assert "nearest other attractions" in build_parser().format_help()
    with pytest.raises(SystemExit):
        parse_job_args("extract_page_fields", "--markers", "colour", "red")


def test_runs_job_with_custom_markers_and_writes_result(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path, pages=[(1, None, '<b>Egg</h1>\n* <a href="/x">X</a>')]
    )
    marker_args = ["--markers", "item", "* ", "--markers", "name_start", "<b>"]
    main(["extract_with_custom_marker", data_dir, *marker_args, "--result", out_dir])
    assert rows(spark.read.parquet(out_dir), "line_no", "name", "link") == [
        (2, "Egg", "/x")
    ]


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["build_catalog", str(tmp_path)])
    assert "input does not exist" in capsys.readouterr().err
