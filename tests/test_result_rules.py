"""Lab-result rules on small hand-built values (results are made up)."""

from decimal import Decimal

import pytest

from clinimerge.functions import results as RS

TYPE_CASES = [
    ("5.4", "n", Decimal("5.400000000")),
    ("-0.4", "n", Decimal("-0.400000000")),
    ("7.", "n", Decimal("7.000000000")),
    ("1e3", "n", Decimal("1000.000000000")),
    (" 12 ", "n", Decimal("12.000000000")),
    ("nan", "t", None),
    ("inf", "t", None),
    ("1d", "t", None),
    ("4,5", "t", None),
    ("<5", "t", None),
    ("", "t", None),
    (None, None, None),
    ("<p>" + "x" * 80 + "</p>", "h", None),
    ("<b>short</b>", "t", None),
]


@pytest.mark.parametrize("raw,kind,number", TYPE_CASES)
def test_result_typing(spark, raw, kind, number):
    df = spark.createDataFrame([(raw,)], "r string")
    row = df.select(RS.result_type("r"), RS.result_number("r")).first()
    assert row[0] == kind
    assert row[1] == number


def test_result_text_replaces_tags(spark):
    df = spark.createDataFrame([("<b>high</b>  value\t",)], "r string")
    assert df.select(RS.result_text("r")).first()[0] == " high value "


def test_stamp(spark):
    df = spark.createDataFrame(
        [("lipid profile", "hdl (direct)", "mg / dl"), ("Lipid  PROFILE", "HDL direct", "MG/dl"), (None, None, None), (None, "x", None)],
        "t string, b string, u string",
    )
    out = [r[0] for r in df.select(RS.biomarker_stamp("t", "b", "u")).collect()]
    assert out == ["lipidprofile__hdldirect__mg/dl", "lipidprofile__hdldirect__mg/dl", None, "__x__"]
