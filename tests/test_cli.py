import csv

from stintwise.cli import available_jobs, build_parser


def test_every_job_is_listed_in_help_and_has_a_summary_line():
    usage = build_parser().format_help()
    for name, job in available_jobs().items():
        assert name in usage and job.__doc__.splitlines()[0].endswith(".")


def test_every_option_sets_stream_trigger_interval():
    argv = ["stream_lap_ingest", "--data-dir", "laps", "--every", "1 minute"]
    assert build_parser().parse_args(argv).pace.interval == "1 minute"
