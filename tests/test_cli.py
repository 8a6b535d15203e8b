from datetime import datetime

from lagbook import cli
from lagbook.plans import JOBS


def test_every_job_is_a_command_with_a_description():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_parses_now_timestamp_and_list_options():
    parse_args = cli.build_parser().parse_args
    start_time = datetime.now()
    as_of = parse_args(["frequency_triangle", "book", "--as-of", "now"]).as_of
    assert start_time <= as_of <= datetime.now()
    assert parse_args(
        ["stop_loss_layers", "book", "--deductibles", "5", "10"]
    ).deductibles == [5, 10]


def test_custom_scope_bypasses_default_segment_filter(spark, make_book):
    book = make_book(query_scopes=[(7, 4)])
    for scope in ("query_scopes", book["policies"].filter("policy_id = 4")):
        rows = JOBS["scoped_frequency_triangle"](
            spark, book.location, scope=scope
        ).collect()
        assert [row.claim_incurred_date for row in rows] == ["04/01/2020"]


def test_job_applies_options_and_writes_output(spark, make_book, tmp_path):
    output = tmp_path / "report"
    cli.main(
        [
            *("scoped_frequency_triangle", make_book().location),
            *("--predicate", "segment = :wanted", "--parameters", '{"wanted": "B"}'),
            *("--as-of", "2020-05-15", "--format", "csv", "--output", str(output)),
        ]
    )
    lines = "".join(
        path.read_text() for path in sorted(output.glob("*.csv"))
    ).splitlines()
    assert [line.rstrip(",") for line in lines if line[0].isdigit()] == [
        "01/01/2020,1700,0.00,0.00,0.59,0.59",
        "04/01/2020,100,10.00",
    ]
