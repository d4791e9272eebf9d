"""Row-level data quality rules. Each rule is a named SQL condition; a row fails if it is false or null."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from plantlake.functions.readings import HAS_USABLE_STATUS, is_valid_reading
from plantlake.functions.sql import all_of, array_of, text_literal

Rules = Mapping[str, str]

ALL_RULES = "all"

# Silver layer expectations: no sensor column is null or contains the sentinel value.
READING_RULES: Rules = {
    "reading1": is_valid_reading("reading_1"),
    "reading2": is_valid_reading("reading_2"),
    "reading3": is_valid_reading("reading_3"),
}


def filter_by_rules(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. Supports streaming."""
    return rows.filter(all_of(rules.values()))


def count_rule_results(rows: DataFrame, rules: Rules) -> DataFrame:
    """Count ``passed_rows`` and ``failed_rows`` per ``rule_name``, plus an ``all`` row for the rules combined."""
    if ALL_RULES in rules:
        raise ValueError(
            f"{ALL_RULES!r} stands for all rules together and cannot name one of them"
        )
    conditions = {**rules, ALL_RULES: all_of(rules.values())}
    rule_counts_expr = array_of(
        f"struct({text_literal(name)} AS rule_name, count_if({condition}) AS passed_rows,"
        f" count(1) - count_if({condition}) AS failed_rows)"
        for name, condition in conditions.items()
    )
    return rows.selectExpr(f"{rule_counts_expr} AS tallies").selectExpr(
        "inline(tallies)"
    )


def filter_valid_readings(
    readings: DataFrame, rules: Rules = READING_RULES
) -> DataFrame:
    """Return the readings that have a usable status and pass every rule."""
    return filter_by_rules(readings.filter(HAS_USABLE_STATUS), rules)


def compute_quality_metrics(
    readings: DataFrame, rules: Rules = READING_RULES
) -> DataFrame:
    """Compute pass and fail counts per rule for readings with a usable status."""
    return count_rule_results(readings.filter(HAS_USABLE_STATUS), rules)
