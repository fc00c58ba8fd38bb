import math
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leaselens.functions.cells import cols, words
from leaselens.functions.formulas import evaluate_formula
from leaselens.functions.labels import encode_label
from leaselens.functions.times import epoch_micros, parse_timestamp, time_part
from leaselens.listings import CLASSES
from leaselens.session import create_small_df


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).select(expression).collect()
    ]


def test_formula_supports_exponents_and_dotted_column_names(spark):
    expression = evaluate_formula("{0}*{1}**2-{0}", cols(["a", "b.01"]))
    assert evaluate(
        spark, "a bigint, `b.01` bigint", zip(range(5), range(10, 15)), expression
    ) == [0, 120, 286, 504, 780]


@pytest.mark.parametrize(
    ("template", "expected"),
    [
        ("{0}/{1}", [-3.5, None, None, None]),
        ("{0} % {1}", [1, None, None, None]),
        ("{0} // {1}", [-4, None, None, None]),
        ("-{1}**2 + abs({0})", [3, 5, None, None]),
        ("sqrt({0}) + {1}", [None, math.sqrt(5), None, None]),
        ("({0} > {1}) * 10", [0, 10, None, None]),
        ("{0} * 1e308 + {1}", [None, None, None, None]),
    ],
)
def test_formula_follows_python_semantics_and_returns_null_on_error(
    spark, template, expected
):
    rows = [(-7.0, 2), (5.0, 0), (math.nan, 1), (1.0, None)]
    assert (
        evaluate(
            spark, "a double, b int", rows, evaluate_formula(template, cols(["a", "b"]))
        )
        == expected
    )


@pytest.mark.parametrize(
    "template",
    [
        "{0}",
        "{0}+{1}+{2}",
        "{0}+{2}",
        "{0}+*{1}",
        "open({0})+{1}",
        "{0}.real+{1}",
        "{0}+{1}+x",
    ],
)
def test_formula_rejects_mismatched_placeholders_and_non_arithmetic_syntax(
    spark, template
):
    with pytest.raises(ValueError, match="Formula"):
        evaluate_formula(template, cols(["a", "b"]))


def test_parse_timestamp_is_strict_and_timezone_naive(spark):
    cases = {
        "2024-03-05 07:04:09": datetime(2024, 3, 5, 7, 4, 9),
        "2024-3-5 7:4:9": datetime(2024, 3, 5, 7, 4, 9),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            [
                None,
                "",
                "2023-02-29 00:00:00",
                "2024-03-05 24:00:00",
                "2024-03-05 23:59:60",
                "2024-03-05",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-03-05T07:04:09",
                " 2024-03-05 07:04:09",
                "2024-03-05 07:04:09.5",
                "24-03-05 07:04:09",
            ]
        ),
    }
    assert evaluate(
        spark, "text string", zip(cases), parse_timestamp(F.col("text"))
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("time_format", "text"),
    [
        ("%m/%d/%Y at %I:%M %p", "3/10/2024 at 2:30 AM"),
        ("%Y%m%dT%H%M", "20240310T0230"),
        ("%d %b %y %H.%M", "10 Mar 24 02.30"),
    ],
)
def test_parse_timestamp_supports_strptime_formats(spark, time_format, text):
    result = evaluate(
        spark,
        "text string",
        [(text,), ("soon",)],
        parse_timestamp(F.col("text"), time_format),
    )
    assert result == [datetime.strptime(text, time_format), None]


def test_time_arithmetic_ignores_daylight_saving(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30),
        datetime(9999, 12, 31),
    ]
    parts = F.array(
        epoch_micros(F.col("t")),
        time_part(F.col("t"), "weekday"),
        time_part(F.col("t"), "microsecond"),
    )
    expected = [
        [(ts - datetime(1970, 1, 1)) // ts.resolution, ts.weekday(), ts.microsecond]
        for ts in timestamps
    ]
    assert evaluate(spark, "t timestamp_ntz", zip(timestamps), parts) == expected


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t", "one", " a\tb\r\nc ", "no\u00a0fee"]
    assert evaluate(spark, "text string", zip(texts), words(F.col("text"))) == [
        None,
        0,
        0,
        1,
        3,
        1,
    ]


def test_unknown_label_encodes_to_null_or_raises_in_strict_mode(spark):
    rows = [("high",), ("low",), ("High",), (None,)]
    assert evaluate(
        spark, "text string", rows, encode_label(F.col("text"), CLASSES)
    ) == [2, 0, None, None]
    with pytest.raises(PySparkException, match="Unknown label: High"):
        evaluate(
            spark,
            "text string",
            rows,
            encode_label(F.col("text"), CLASSES, strict=True),
        )
