"""Ordered, case-sensitive place-name rules compiled into Column expressions.

A rule set is small configuration (one row per spelling fix), so it is read
once on the driver and compiled into a single
``CASE WHEN`` chain that runs inside whole-stage codegen.  The first matching
rule in ``rule_id`` order wins; unmatched values and nulls pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TESTS = ("contains", "equals", "ends_with", "starts_with")


@dataclass(frozen=True)
class NameRule:
    rule_id: int
    field: str
    test: str
    pattern: str
    canonical: str
    guard_country: str | None = None


# The canonical place-name rules of the case reports, in rule order: four
# country spellings, then United States labels ending in a state code (the
# Washington code appears twice, as in the original rule list).
DEFAULT_RULES: tuple[NameRule, ...] = (
    NameRule(1, "country", "contains", "Iran", "Iran"),
    NameRule(2, "country", "contains", "Republic of Korea", "South Korea"),
    NameRule(3, "country", "contains", "South Korea", "South Korea"),
    NameRule(4, "country", "contains", "Korea, South", "South Korea"),
    NameRule(5, "country", "contains", "Mainland China", "China"),
    NameRule(6, "country", "contains", "China", "China"),
    NameRule(7, "country", "equals", "US", "United States"),
    NameRule(8, "province", "ends_with", "CA", "California", "United States"),
    NameRule(9, "province", "ends_with", "WA", "Washington", "United States"),
    NameRule(10, "province", "ends_with", "NY", "New York", "United States"),
    NameRule(11, "province", "ends_with", "NJ", "New Jersey", "United States"),
    NameRule(12, "province", "ends_with", "IL", "Illinois", "United States"),
    NameRule(13, "province", "ends_with", "WA", "Washington", "United States"),
    NameRule(14, "province", "ends_with", "OR", "Oregon", "United States"),
    NameRule(15, "province", "ends_with", "TX", "Texas", "United States"),
    NameRule(16, "province", "ends_with", "CO", "Colorado", "United States"),
    NameRule(17, "province", "ends_with", "AZ", "Arizona", "United States"),
    NameRule(18, "province", "ends_with", "MA", "Massachusetts", "United States"),
    NameRule(19, "province", "ends_with", "WI", "Wisconsin", "United States"),
    NameRule(20, "province", "ends_with", "NH", "New Hampshire", "United States"),
    NameRule(21, "province", "ends_with", "PA", "Pennsylvania", "United States"),
    NameRule(22, "province", "ends_with", "NC", "North Carolina", "United States"),
    NameRule(23, "province", "ends_with", "SC", "South Carolina", "United States"),
)


def load_rules(rules: DataFrame) -> tuple[NameRule, ...]:
    """Read a rule table (rule_id, field, test, pattern, canonical, guard_country)."""
    cols = ["rule_id", "field", "test", "pattern", "canonical"]
    if "guard_country" in rules.columns:
        cols.append("guard_country")
    rows = rules.select(*cols).orderBy("rule_id").collect()
    out = []
    for r in rows:
        d = r.asDict()
        if d["test"] not in TESTS:
            raise ValueError(f"rule {d['rule_id']}: unknown test {d['test']!r}")
        out.append(NameRule(d["rule_id"], d["field"], d["test"], d["pattern"], d["canonical"],
                            d.get("guard_country")))
    return tuple(out)


def _matches(value: Column, rule: NameRule) -> Column:
    pattern = F.lit(rule.pattern)
    if rule.test == "contains":
        return value.contains(pattern)
    if rule.test == "equals":
        return value == pattern
    if rule.test == "ends_with":
        return value.endswith(pattern)
    return value.startswith(pattern)


def _chain(pairs: list[tuple[Column, Column]], otherwise: Column) -> Column:
    if not pairs:
        return otherwise
    expr = F.when(*pairs[0])
    for cond, val in pairs[1:]:
        expr = expr.when(cond, val)
    return expr.otherwise(otherwise)


def canonical_country(country: Column, rules: tuple[NameRule, ...]) -> Column:
    """Map a trimmed country spelling through the country rules."""
    pairs = [(_matches(country, r), F.lit(r.canonical)) for r in rules if r.field == "country"]
    return _chain(pairs, country)


def _province_conditions(province: Column, country: Column, rules: tuple[NameRule, ...]) -> list[tuple[Column, NameRule]]:
    out = []
    for r in rules:
        if r.field != "province":
            continue
        cond = _matches(province, r)
        if r.guard_country is not None:
            cond = (country == F.lit(r.guard_country)) & cond
        out.append((cond, r))
    return out


def canonical_province(province: Column, country: Column, rules: tuple[NameRule, ...]) -> Column:
    """Map a trimmed province through the province rules guarded by the canonical country."""
    pairs = [(c, F.lit(r.canonical)) for c, r in _province_conditions(province, country, rules)]
    return _chain(pairs, province)


def province_rule_matched(province: Column, country: Column, rules: tuple[NameRule, ...]) -> Column:
    """True when some province rule applies to the row."""
    conds = [c for c, _ in _province_conditions(province, country, rules)]
    if not conds:
        return F.lit(False)
    any_match = conds[0]
    for c in conds[1:]:
        any_match = any_match | c
    return F.coalesce(any_match, F.lit(False))
