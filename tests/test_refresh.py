"""Test the pipeline from CSV ingestion to validated marts, via the Python API and the CLI."""

import csv
import random
import re
from datetime import date

import pytest

from dealwright.cli import main
from dealwright.operators.checks import not_null
from dealwright.plans.loading import refresh
from dealwright.plans.loading.jobs import load_opportunity_csv
from dealwright.plans.marts.jobs import DataQualityError, publish_checked_marts
from dealwright.plans.marts.models import CHECKS, MARTS
from dealwright.plans.reps.jobs import rep_tenure
from dealwright.sources.csv_files import read_inferred_csv, read_typed_csv
from dealwright.sources.schemas import SCHEMAS
from dealwright.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql, assert_same_rows, column, rows
from tests.support.plans import plan_of, written_plans
from tests.support.tables import account, deal, product, rep, write_tables

EXPORT_CSV_LINES = {
    "opportunities": [
        "d1,Ana,Desk,Acme,Won,2025-01-01,2025-02-01,0",
        "d2, Ana ,Desk,Acme,Engaging,2025-06-20,,",
    ],
    "accounts": ["Acme,retail,1990,5000000.5,12,Here,"],
    "sales_teams": ["Ana,Max,East"],
    "products": ["Desk,Office,10"],
    "data_dictionary": ['products,series,"Its ""family"""'],
}


def write_csv(path, *lines):
    path.write_bytes("".join(line + "\r\n" for line in lines).encode())
    return str(path)


@pytest.fixture
def export_dir(tmp_path):
    directory = tmp_path / "export"
    directory.mkdir()
    for table, lines in EXPORT_CSV_LINES.items():
        write_csv(directory / f"{table}.csv", ",".join(SCHEMAS[table].names), *lines)
    return directory


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_csv_round_trip_preserves_strings(spark, tmp_path, line_end, quoting):
    # Generate random names from characters that CSV parsers tend to alter.
    tokens = [*" \t\r\n\0\"',\\#aé𠮷\N{BYTE ORDER MARK}\N{LINE SEPARATOR}", "\r\n"]
    rng = random.Random(0)
    roster = [
        tuple(
            "".join(rng.choices(tokens, k=rng.randint(0, 4))) or None for _ in range(3)
        )
        for _ in range(5000)
    ]
    path = tmp_path / "roster.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=quoting)
        writer.writerows([SCHEMAS["sales_teams"].names, *roster])
    assert rows(read_typed_csv(spark, str(path), "sales_teams")) == roster


def test_multiline_csv_is_split_across_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    roster = [
        (f"rep {n}", "a,b,c\r\n" * (n % 5), 'say "\n' * 2000 * (n == 70))
        for n in range(999)
    ]
    roster = [tuple(field or None for field in row) for row in roster]
    for line_end in ("\r\n", "\n"):
        with (tmp_path / f"{len(line_end)}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerows([SCHEMAS["sales_teams"].names, *roster])
    loaded_df = read_typed_csv(spark, str(tmp_path), "sales_teams")
    assert_same_rows(rows(loaded_df), roster * 2)
    assert loaded_df.selectExpr("spark_partition_id()").distinct().count() > 10


def test_single_line_records_load_without_materialization_or_shuffle(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    roster = [(f" rep {n}", 'a,"b"\r' * (n % 3) or None, "East\t") for n in range(999)]
    for line_end, quoting in [("\r\n", csv.QUOTE_MINIMAL), ("\n", csv.QUOTE_ALL)]:
        with (tmp_path / f"{quoting}.csv").open(
            "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.writer(file, lineterminator=line_end, quoting=quoting)
            writer.writerows([SCHEMAS["sales_teams"].names, *roster, []])
    with written_plans() as writes:
        loaded_df = read_typed_csv(spark, str(tmp_path), "sales_teams")
    assert not writes and "Join" not in plan_of(loaded_df)
    assert_same_rows(rows(loaded_df), roster * 2)
    assert loaded_df.filter("manager IS NULL").count() == 666
    assert loaded_df.selectExpr("spark_partition_id()").distinct().count() > 10


def test_parser_codegen_stays_within_jit_method_size_limit(spark, export_dir, capsys):
    read_typed_csv(
        spark, str(export_dir / "opportunities.csv"), "opportunities"
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


def test_only_first_line_is_treated_as_header(spark, tmp_path):
    column_names = SCHEMAS["sales_teams"].names
    header = ",".join(column_names)
    repeated_header_path = write_csv(tmp_path / "repeated.csv", header, header)
    assert rows(read_typed_csv(spark, repeated_header_path, "sales_teams")) == [
        tuple(column_names)
    ]
    with pytest.raises(ValueError, match="header of .*late.csv"):
        read_typed_csv(
            spark, write_csv(tmp_path / "late.csv", "a,b,c", header), "sales_teams"
        )


@pytest.mark.parametrize(
    ("name", "line"), [("Desk", "<Rack,Server,30d>"), ('"De\nsk"', "4")]
)
def test_parse_error_identifies_malformed_line(spark, tmp_path, name, line):
    # The last price is intentionally malformed.
    lines = ["product,series,sales_price", f"{name},Office,10", "Rack,Server,30d"]
    path = write_csv(tmp_path / "products.csv", *lines)
    with pytest.raises(
        Exception, match=f"Line {line} of .*products.csv has an unfit sales_price"
    ):
        rows(read_typed_csv(spark, path, "products"))


def test_undeclared_types_are_inferred(spark, tmp_path):
    path = write_csv(
        tmp_path / "notes.csv", "note,count,share,day", "a,1,0.5,2025-01-31"
    )
    types = [data_type for _, data_type in read_inferred_csv(spark, path).dtypes]
    assert types == ["string", "int", "double", "date"]


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("table", "lines"),
    [
        ("products", ["series,product,sales_price", "Office,Desk,10"]),
        ("products", ["product,series,sales_price", "Desk,Office,cheap"]),
        ("products", ["PRODUCT,Series,SALES_PRICE", "Desk,Office,10"]),
        ("products", ["product,series,sales_price", "Desk,Office,30d"]),
        ("products", ["product,series,sales_price", "Desk,Office,0x1p4"]),
        (
            "products",
            ["product,series,sales_price", '"Desk,Office,10', "Rack,Server,20"],
        ),
        ("products", ["product,series,sales_price", "Desk,Office"]),
        (
            "opportunities",
            [",".join(SCHEMAS["opportunities"].names), "d,,,,,2025-02-30,,"],
        ),
    ],
)
def test_malformed_file_fails_load_without_committing(
    spark, export_dir, tmp_path, table, lines
):
    refresh.load_raw_tables(spark, export_dir, tmp_path)
    snapshot_before = Warehouse(spark, tmp_path / "raw").current
    write_csv(export_dir / f"{table}.csv", *lines)
    with pytest.raises(Exception, match=f"{table}.csv"):
        refresh.load_raw_tables(spark, export_dir, tmp_path)
    assert Warehouse(spark, tmp_path / "raw").current == snapshot_before


def test_refresh_after_crash_reports_failed_checks_and_keeps_marts(
    spark, export_dir, tmp_path
):
    refresh.load_raw_tables(spark, export_dir, tmp_path)
    orphan_dir = tmp_path / "marts" / "deal_scoring" / "0000000001-stopped"
    orphan_dir.mkdir(parents=True)
    (orphan_dir / "part-0.parquet").write_text("half a file")

    report = rows(refresh.full_refresh(spark, export_dir, tmp_path))
    assert len(report) == 19
    assert ("load", "opportunities", 2, "ok") in report
    failures = [row for row in report if row[3] != "ok"]
    assert failures == [("test", "clean_opportunities", 1, "failed")]
    scores = Warehouse(spark, tmp_path / "marts").read("deal_scoring")
    assert column(scores, "open_deal_age_days") == [
        (date.today() - date(2025, 6, 20)).days
    ]
    assert (
        spark.sql("SELECT count(*) FROM enrich_deals WHERE manager = 'Max'").first()[0]
        == 2
    )


def test_cli_runs_phases_independently(spark, export_dir, tmp_path, capsys):
    write_csv(
        export_dir / "catalog.csv", "product,series,sales_price", "Desk,Renamed,10"
    )
    assert (
        main(
            [
                "load",
                str(export_dir),
                str(tmp_path),
                "--file",
                "products",
                "catalog.csv",
            ]
        )
        == 0
    )
    assert main(["build", str(tmp_path), "--as-of", "2025-06-30"]) == 0
    assert main(["test", str(tmp_path)]) == 1
    assert "won_value_positive" in capsys.readouterr().out

    main(["locate", str(tmp_path / "marts"), "deal_scoring"])
    scores = spark.read.parquet(capsys.readouterr().out.strip())
    assert rows(scores, "product_series", "open_deal_age_days") == [("Renamed", 10)]

    main(["build", str(tmp_path), "--as-of", "2025-07-01", "--namespace", "nightly"])
    assert column(
        spark.newSession().table("nightly.deal_scoring"), "open_deal_age_days"
    ) == [11]
    capsys.readouterr()
    main(["superseded", str(tmp_path / "marts")])
    assert len(capsys.readouterr().out.split()) == len(MARTS)
    query = "SELECT series FROM deal_scoring JOIN clean_products USING (product)"
    main(["sql", str(tmp_path), query])
    assert "Renamed" in capsys.readouterr().out


def test_cli_refresh_exits_zero_for_valid_export(spark, export_dir, tmp_path):
    header = ",".join(SCHEMAS["opportunities"].names)
    write_csv(
        export_dir / "opportunities.csv", header, EXPORT_CSV_LINES["opportunities"][1]
    )
    assert main(["refresh", str(export_dir), str(tmp_path)]) == 0


def test_cli_runs_jobs_by_name(spark, awkward_dir, tmp_path, capsys):
    command = ["run", "rep_tenure", awkward_dir, "--output-dir", str(tmp_path)]
    assert main([*command, "--as-of", "2025-06-30"]) == 0
    assert_matches_sql(
        Warehouse(spark, tmp_path).read("rep_tenure"), "rep_tenure", awkward_dir
    )
    assert main(command) == 0
    expected_df = rep_tenure(spark, awkward_dir, date.today())
    assert_same_rows(
        rows(Warehouse(spark, tmp_path).read("rep_tenure")), rows(expected_df)
    )
    with pytest.raises(SystemExit, match="takes no as_of"):
        main(["run", "clean_products", awkward_dir, "--as-of", "2025-01-01"])
    main(["jobs"])
    assert "rep_tenure: How long" in capsys.readouterr().out


def test_opportunity_csv_load_is_idempotent(spark, awkward_dir, tmp_path):
    load_opportunity_csv(spark, awkward_dir, tmp_path)
    rerun_df = load_opportunity_csv(spark, awkward_dir, tmp_path)
    assert_matches_sql(rerun_df, "load_opportunity_csv", awkward_dir)
    quarantine_df = Warehouse(spark, tmp_path).read("quarantined_lines")
    assert ("mixed.csv", "", "bad_shape") in rows(
        quarantine_df, "file_name", "line_text", "status"
    )
    loaded_df = Warehouse(spark, tmp_path).read("loaded_deals")
    assert loaded_df.count() + quarantine_df.count() == rerun_df.count()


def test_corrected_lines_and_headers_replace_stored_versions(spark, tmp_path):
    header = ",".join(SCHEMAS["opportunities"].names)
    first_ids = iter([100, 200, 300])

    def load_lines(*texts):
        first_id = next(first_ids)
        lines = [
            {
                "line_id": first_id + n,
                "file_name": "deals.csv",
                "line_no": n,
                "line_text": text,
            }
            for n, text in enumerate(texts, 1)
        ]
        data_dir = write_tables(tmp_path / str(first_id), opportunity_csv=lines)
        report = load_opportunity_csv(spark, data_dir, tmp_path / "out")
        assert sorted(column(report, "line_id")) == [
            line["line_id"] for line in lines[1:]
        ]
        tables = map(
            Warehouse(spark, tmp_path / "out").read,
            ["loaded_deals", "quarantined_lines"],
        )
        return [sorted(column(table, "line_id")) for table in tables]

    # The invalid header and the non-numeric value are intentional.
    assert load_lines("id,value", "a,,,,,,,1", "b,,,,,,,much", "c,,,,,,,3") == [
        [],
        [102, 103, 104],
    ]
    assert load_lines(header, "a,,,,,,,1", "b,,,,,,,much", "c,,,,,,,3") == [
        [202, 204],
        [203],
    ]
    assert load_lines(header, "a,,,,,,,1", "b,,,,,,,2", "c,,,,,,,much") == [
        [202, 303],
        [304],
    ]


def test_failed_check_keeps_previously_published_marts(spark, tmp_path):
    dimensions = {
        "sales_teams": [rep()],
        "accounts": [account()],
        "products": [product()],
    }
    valid = write_tables(
        tmp_path / "sound", opportunities=[deal("old", "Engaging")], **dimensions
    )
    invalid_deals = [deal("new", "Engaging", account=None), deal("odd", "On Hold")]
    invalid = write_tables(
        tmp_path / "faulty", opportunities=invalid_deals, **dimensions
    )
    checks = [*CHECKS, not_null("deal_scoring", "account")]
    output_dir = tmp_path / "out"

    publish_checked_marts(spark, valid, output_dir, checks=checks)
    locations_before = {
        name: Warehouse(spark, output_dir).locations(name) for name in MARTS
    }
    with pytest.raises(DataQualityError, match="deal_scoring.account not_null"):
        publish_checked_marts(spark, invalid, output_dir, checks=checks)

    warehouse = Warehouse(spark, output_dir)
    assert {name: warehouse.locations(name) for name in MARTS} == locations_before
    assert rows(warehouse.read("quarantined_deals"), "opportunity_id", "verdict") == [
        ("odd", "bad_stage")
    ]
