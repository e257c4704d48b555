"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from tests.sql import rows
from trug.cli import build_parser, job_arguments, main
from trug.plans.recommendation import Request
from trug.registry import all_jobs
from trug.settings import Thresholds
from trug.sources.messages import KafkaTopic
from trug.sources.outputs import Outputs
from trug.streaming.runner import StreamOptions


@pytest.mark.parametrize(
    ("command", "arguments"),
    [
        ("suggestion_job data", {}),
        (
            "suggestion_job data --customer 7 --cutoff 20220101 --segment-count 4",
            {"request": Request(customer=7), "cutoff": 20220101, "segment_count": 4},
        ),
        (
            "basket_suggestions data --min-support 0.2",
            {"thresholds": Thresholds(6, 0.2, 0.6)},
        ),
        ("purchase_baskets data --customers 1 2", {"customers": [1, 2]}),
        (
            "refresh_itemsets data --new-since 2024-03-01",
            {"new_since": datetime(2024, 3, 1)},
        ),
        (
            "stream_word_counts data --brokers a:1 --topic-name notes --follow",
            {"topic": KafkaTopic("a:1", "notes"), "pace": StreamOptions(follow=True)},
        ),
    ],
)
def test_parses_flags_into_job_arguments(command, arguments):
    parsed_args = build_parser(all_jobs()).parse_args(command.split())
    assert job_arguments(all_jobs()[parsed_args.job], vars(parsed_args)) == arguments


def test_help_lists_every_job_with_description():
    help_text = " ".join(build_parser(all_jobs()).format_help().split())
    for name, job in all_jobs().items():
        assert f"{name} {job.__doc__.split()[0]}" in help_text


def test_reports_invalid_argument_before_running_job(capsys):
    with pytest.raises(SystemExit):
        main(["association_rules", "data", "--min-support", "2"])
    assert "min_support must be in (0, 1]" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("kmeans_segments --segment-count 0", "at least 1"),
        ("mixture_segments --components 0", "at least one component"),
        ("segment_stability --refits 0", "at least 1"),
        ("write_results --file-format xml", "must be one of"),
    ],
)
def test_rejects_invalid_settings(spark, empty_shop, command, message):
    job_name, *flags = command.split()
    with pytest.raises(ValueError, match=message):
        main([job_name, empty_shop, *flags])


def test_runs_job_then_prints_and_exports_result(
    spark, example_shop, tmp_path, out_dir, capsys
):
    export_path = str(tmp_path / "export")
    options = f"--size-limit 3 --out-dir {out_dir} --export {export_path} --export-format json"
    main(["purchase_baskets", example_shop, *options.split()])
    labels = "fern green|lily white|rose red|tulip yellow"
    assert labels in capsys.readouterr().out
    assert rows(spark.read.json(export_path).select("purchase", "item_labels")) == [
        (4, labels)
    ]
    assert rows(Outputs(spark, out_dir).read("baskets")) == [(4, labels.split("|"))]
