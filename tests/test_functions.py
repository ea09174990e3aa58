"""Unit tests for column expressions on individual cell values."""

import pytest
from pyspark.sql import functions as F

from snaplens.functions import labels
from snaplens.functions.detection import (
    AMD_GPU_PATTERN,
    AMD_PRODUCT_PATTERN,
    AMD_WORD_PATTERN,
    GPU_COLUMNS,
    mentions_amd_gpu,
)
from snaplens.functions.file_names import edition_key, list_label
from snaplens.functions.numbers import (
    is_numeric_only,
    number,
    parse_positive_number,
    parse_integer,
)
from snaplens.functions.percent import growth_label, share_label
from snaplens.functions.rules import Rule, RulePack
from snaplens.functions.text import found, normal_form, trim_whitespace
from snaplens.operators import labelling
from snaplens.operators.labelling import label_rows, with_labels
from snaplens.queries.inputs import load_panel, load_rules
from tests.comparing import assert_rows


@pytest.fixture
def check(spark):
    def check_cases(expression, cases, input_column="cell"):
        rows = spark.createDataFrame(
            [(text,) for text in cases], f"{input_column} string"
        )
        assert dict(rows.select(input_column, expression).collect()) == cases

    return check_cases


def test_trimming_handles_unicode_whitespace(check):
    check(
        trim_whitespace("cell"),
        {"\t a b\xa0\N{IDEOGRAPHIC SPACE}\n": "a b", "\x85": "", "é": "é", None: None},
    )
    check(
        normal_form("cell"),
        {
            " Accelerator/Co-Processor ": "accelerator co processor",
            "R_MAX [TF]": "r max tf",
            "--": "",
        },
    )


def test_number_parsing(check):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            ".",
            "1,204.5",
            "1d",
            "0x1p3",
            "1_0",
            "inf",
            "NaN",
            "1e999",
            "9" * 400,
            "٣",
            "1 2",
            "\x011",
        ]
    )
    check(
        number("cell"),
        {
            "12": 12,
            " 3.0\xa0": 3,
            "-.5": -0.5,
            "+6.": 6,
            "2E3": 2000,
            "0": 0,
            "7\n": 7,
            **invalid_cases,
        },
    )
    check(
        parse_positive_number("cell"),
        {"12": 12, "0.25": 0.25, "0": None, "0.0": None, "-3": None, **invalid_cases},
    )
    check(
        parse_integer("cell"),
        {
            "2024": 2024,
            "2024.0": 2024,
            " 2.024e3 ": 2024,
            "2024.5": None,
            "2147483648": None,
            **invalid_cases,
        },
    )


def test_is_numeric_only(check):
    numeric_cases = dict.fromkeys(
        ["1,024", " 12 ", "1_000.5", "1.5e3", "-Infinity", "nan", "1e999"], True
    )
    check(
        is_numeric_only("cell"),
        numeric_cases
        | dict.fromkeys([None, "", ",", "1d", "1__0", "_1", "A100"], False),
    )


def test_file_name_parsing(check):
    check(
        edition_key("cell"),
        {
            "PERF_202411.csv": 202411,
            "2019 and 202306": 202306,
            "list 2024": 202400,
            "199911": 0,
        },
    )
    check(
        list_label("cell"),
        {
            "PERF_202411.csv": "2024",
            "old.v2.csv": "old.v2",
            "plain": "plain",
            "list.2024": "list",
        },
    )


def test_amd_word_product_and_gpu_patterns(check):
    flags = F.array(
        *[
            found("cell", pattern)
            for pattern in (AMD_WORD_PATTERN, AMD_PRODUCT_PATTERN, AMD_GPU_PATTERN)
        ]
    )
    cases = {
        "amd Genoa": [True, True, False],
        "EPYC 7763": [False, True, False],
        "MI300A": [False, False, True],
    }
    check(
        flags,
        cases
        | {"MI250": [False, True, True]}
        | dict.fromkeys(["AMD64", "éAMD", " ", None], [False] * 3),
    )


def test_gpu_prefilter_has_no_false_negatives(spark):
    texts = [
        "MI300",
        "mı300",
        "Mİ300",
        "mi٣٠٠",
        "İNSTİNCT",
        "distinct",
        "semi300",
        "mi3",
    ]
    rows = spark.createDataFrame(
        [[text] * len(GPU_COLUMNS) for text in texts], GPU_COLUMNS
    )
    assert_rows(
        rows.where(mentions_amd_gpu()), rows.where(found("computer", AMD_GPU_PATTERN))
    )
    assert rows.where(mentions_amd_gpu()).count() == 5


def test_accelerator_labels(spark, rules):
    older = labels.OLDER_NVIDIA
    expected = [
        (None, "none", None, None, None),
        ("  ", "none", None, None, None),
        ("12,288", "none", None, None, None),
        (
            "nvidia GB200",
            "NVIDIA",
            "NVIDIA",
            "B200 (incl. GB200, HGX B200, DGX B200)",
            None,
        ),
        (
            "NVIDIA H100/H200",
            "NVIDIA",
            "NVIDIA",
            "H200 (incl. GH200, HGX H200, H100/H200)",
            None,
        ),
        ("NVIDIA H100", "NVIDIA", "NVIDIA", "H100", None),
        ("NVIDIA A100 40GB", "NVIDIA", "NVIDIA", older, "A100 variants"),
        ("NVIDIA Volta V100", "NVIDIA", "NVIDIA", older, "Volta GV100"),
        ("NVIDIA GP100", "NVIDIA", "NVIDIA", older, "Tesla GP100"),
        ("NVIDIA L4", "NVIDIA", "NVIDIA", older, "Other Ampere and older"),
        ("AMD Instinct MI250X", "AMD", "AMD", "MI200 series (MI250X, MI210)", None),
        ("mi300a", "AMD", "AMD", "MI300A", None),
        ("Instinct MI100", "AMD", "AMD", "Other AMD", None),
        (
            "Intel Data Center GPU Max 1550",
            "Intel",
            "Intel",
            "Data Center GPU Max 1550",
            None,
        ),
        ("Intel\xa0Xeon Max", "Intel", "Intel", "Data Center GPU Max", None),
        ("Intel Ponte Vecchio", "Intel", "Intel", "Other Intel", None),
        *[
            (text, "other", "Other", None, None)
            for text in ("Intel Max 1550", "Tesla V100", "AMD Radeon", "1d")
        ],
    ]
    accelerators = spark.createDataFrame(
        [row[:1] for row in expected], "accelerator string"
    )
    label_chain = (
        labels.accelerator_vendor(rules),
        labels.gpu_vendor(),
        labels.model_family(rules),
        labels.model_detail(rules),
    )
    assert_rows(with_labels(accelerators, *label_chain), expected)


def test_cpu_vendor_manufacturer_and_interconnect_labels(check, rules):
    cpu_cases = {
        "Zen-4": "AMD",
        "Sapphire Rapids": "Intel",
        "ARMv8.2": "ARM",
        "A64FX": "ARM",
        "Grace Neoverse": "NVIDIA",
        "": "Other",
    }
    check(labels.cpu_vendor(rules).value, cpu_cases, "cpu_text")
    manufacturer_cases = {
        "Asus": "ASUSTeK",
        "IBM/Lenovo": "Lenovo",
        "HewlettPackard": "HPE",
        " Hewlett-Packard": "Hewlett-Packard",
        "\t": "Unknown",
    }
    check(labels.manufacturer_group(rules).value, manufacturer_cases, "manufacturer")
    interconnect_cases = {
        "GIGABIT-Ethernet": "Ethernet",
        "10G Ethernet": "10G Ethernet",
        " infiniband ": "infiniband",
        None: "Unknown",
    }
    check(labels.interconnect_family().value, interconnect_cases, "interconnect_family")


def test_rules_match_trimmed_values_and_skip_blanks(check):
    patterns = [
        ("nowhere", "."),
        ("site", "(unclosed"),
        ("site", "^it's$"),
        ("site", r"\s"),
        ("site", "x*"),
    ]
    pack = RulePack(
        Rule(priority, "set", target, pattern, pattern)
        for priority, (target, pattern) in enumerate(patterns)
    )
    check(
        pack.label("set"),
        {" IT'S ": "^it's$", "a b": r"\s", " a ": "x*", " ": None, None: None},
        "site",
    )


def test_values_beyond_broadcast_lookup_limit_are_labelled_inline(
    spark, rough_dir, rules, monkeypatch
):
    monkeypatch.setattr(labelling, "MEMO_ROWS", 3)
    rows = load_panel(spark, rough_dir).rows.select("row_id", "manufacturer")
    label = labels.manufacturer_group(rules)
    assert_rows(label_rows(rows, label), with_labels(rows, label))


def test_builtin_rules_match_sample_rule_table(spark, sample_dir, rules):
    rows = load_panel(spark, sample_dir).rows
    sample_rules = load_rules(spark, sample_dir)
    assert_rows(
        *[
            rows.select("row_id", *map(pack.label, rules.set_names))
            for pack in (rules, sample_rules)
        ]
    )


def test_percentages_round_half_to_even(spark):
    pairs = [(current, previous) for current in range(60) for previous in range(60)] + [
        (1001, 1000),
        (999, 1000),
        (5, None),
    ]

    def format_growth(current, previous):
        if not previous:
            return "new" if current and previous == 0 else None
        return (
            "0%"
            if current == previous
            else f"{(current - previous) / previous * 100:+.0f}%"
        )

    labelled = spark.createDataFrame(pairs, "a bigint, b bigint").select(
        "*", growth_label("a", "b"), share_label("a", "b")
    )
    assert_rows(
        labelled,
        [
            (a, b, format_growth(a, b), f"{a / b * 100 if b else 0:.0f}%")
            for a, b in pairs
        ],
    )
