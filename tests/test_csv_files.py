"""Test that CSV input is read losslessly or rejected. Records are synthetic, some deliberately malformed."""

import pytest

from riskloom.operators.summaries import create_small_dataframe
from riskloom.plans.loading import export_and_reload_csv
from riskloom.sources.csv_files import MalformedRecordsError
from riskloom.sources.inputs import read_input
from riskloom.sources.outputs import OutputFolder
from riskloom.sources.schemas import PURCHASES

HEADER = ",".join([*PURCHASES.names, "note"])


def make_csv_record(txn_id="1", source="Ads", age="30", label="0", end=",x") -> str:
    return f"{txn_id},7,,,1.5,D,1.2.3.4,{source},Kite,F,{age},{label}{end}"


def read(spark, folder, *records: str, line_end: str = "\n"):
    (folder / "purchases.csv").write_bytes(
        line_end.join([HEADER, *records, ""]).encode()
    )
    return read_input(spark, str(folder), "purchases")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_string_values(spark, tmp_path, line_end):
    expected_by_field = {"": None, '""': "", '"a,\n\n""b"""': 'a,\n\n"b"'}
    expected_by_field |= {text: text for text in ("NA", " a ", "\\")}
    records = [
        make_csv_record(str(txn_id), source, age="NA")
        for txn_id, source in enumerate(expected_by_field)
    ]
    rows = sorted(read(spark, tmp_path, *records, line_end=line_end).collect())
    assert [(row.source, row.age, row["class"]) for row in rows] == [
        (text, None, 0) for text in expected_by_field.values()
    ]


@pytest.mark.parametrize(
    "damaged, fault",
    [
        (make_csv_record(source="Ads,Mail"), "more or fewer fields"),
        (make_csv_record(end=",x,y"), "more or fewer fields"),
        (make_csv_record(end=""), "more or fewer fields"),
        (make_csv_record(source='"open'), "more or fewer fields"),
        (make_csv_record(txn_id="T2"), "no readable txn_id"),
        (make_csv_record(txn_id=""), "no readable txn_id"),
        (make_csv_record(label="30"), "no class of 0 or 1"),
        (make_csv_record(label=""), "no class of 0 or 1"),
        (make_csv_record(age="thirty"), "an unreadable age"),
    ],
)
def test_rejects_malformed_record(spark, tmp_path, damaged, fault):
    with pytest.raises(
        MalformedRecordsError, match=f"1 record.* {fault}.* in purchases.csv"
    ):
        read(spark, tmp_path, make_csv_record(), damaged)


def test_export_overwrites_previous_files_and_round_trips(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "null",
        "a\rb",
        "a\r\nb",
        "\n",
        '"',
        '\\"',
        "#",
        "É",
        "x" * 100_000,
    ]
    rows = [(txn_id, text, 0.1 + 2.0**-txn_id) for txn_id, text in enumerate(texts)]
    for copies in (1, 2):
        df = create_small_dataframe(
            spark, rows * copies, "txn_id bigint, remark string, value double"
        )
        reloaded_df = export_and_reload_csv(df, OutputFolder(spark, tmp_path))
        assert sorted(reloaded_df.collect()) == [(*row, copies) for row in rows]
