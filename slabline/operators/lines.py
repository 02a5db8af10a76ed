"""Report lines: which event rows a report uses, and how they are cleaned.

Every report follows the same shape. Rows first pass the report's filters
(samples, placeholder installation dates, empty materials). Rows that pass
but cannot be read (no event time, a quantity that is not a number, an
unreadable day) are *invalid*: they are left out of the report and can be
listed with their reason instead of stopping the run. Valid rows whose key
is missing are dropped without a reason, as a grouping would drop them.

A :class:`LineRules` value describes one report's rules; :func:`line_columns`
turns it into plain column expressions, so one select can build the lines
of one report, or of several reports at once from one scan of the events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabline.config import ReportConfig
from slabline.functions.dates import business_lead_time, installed_day, received_day
from slabline.functions.text import event_day, fold_case
from slabline.functions.numbers import whole_quantity
from slabline.operators.once import with_values
from slabline.schema import EVENT_COLUMNS

# Reasons an event row cannot be used, in the order they are tested.
REASON_EVENT_DATE_NULL = "event_date_null"
REASON_QUANTITY_EMPTY = "quantity_empty"
REASON_QUANTITY_INVALID = "quantity_invalid"
REASON_MATERIAL_NULL = "material_null"
REASON_INSTALLATION_DATE_INVALID = "installation_date_invalid"
REASON_RECEIVED_DATE_INVALID = "received_date_invalid"

# Output column names of report lines.
LINE_KEYS = ("eventDay", "orderNumber", "status", "dimension", "sqft")


@dataclass(frozen=True)
class LineRules:
    """Row rules of one report.

    dimension: 'type', 'region', 'material', 'lead', 'none' or any event
    column name used as is.
    """

    dimension: str
    drop_samples: bool = True
    drop_placeholder_install: bool = False
    drop_empty_material: bool = False
    # NULL order number: 'zero' reads it as 0, 'drop' leaves the row out,
    # 'keep' passes it through.
    missing_order: str = "zero"
    empty_quantity_is_zero: bool = True
    apply_aliases: bool = False
    require_dimension: bool = False
    require_status: bool = False
    # Installation and received days must be readable days.
    require_days: bool = False
    # A NULL material makes the row invalid.
    require_material: bool = False


TYPE_LINES = LineRules("type", apply_aliases=True)
REGION_LINES = LineRules("region")
STATUS_LINES = LineRules("none")
LEAD_LINES = LineRules(
    "lead",
    drop_placeholder_install=True,
    missing_order="drop",
    empty_quantity_is_zero=False,
    require_status=True,
    require_days=True,
)
MATERIAL_LINES = LineRules(
    "material",
    drop_empty_material=True,
    missing_order="drop",
    empty_quantity_is_zero=False,
    require_status=True,
    require_material=True,
)
COMPLETE_TYPE_LINES = LineRules(
    "type",
    drop_placeholder_install=True,
    drop_empty_material=True,
    require_dimension=True,
    require_status=True,
)
ALL_ROWS_BY_TYPE = LineRules(
    "orderType",
    drop_samples=False,
    missing_order="drop",
    empty_quantity_is_zero=False,
    require_dimension=True,
    require_status=True,
)
ALL_ROWS_BY_REGION = LineRules(
    "regionName",
    drop_samples=False,
    missing_order="drop",
    empty_quantity_is_zero=False,
    require_dimension=True,
    require_status=True,
)
# Every row with readable days, for calendar-day lead times per line.
ALL_ROWS_WITH_DAYS = LineRules(
    "none",
    drop_samples=False,
    missing_order="keep",
    empty_quantity_is_zero=False,
    require_days=True,
)


def not_equal_null_safe(c: Column, value) -> Column:
    """True unless the column equals the value; NULL passes."""
    return ~c.eqNullSafe(F.lit(value))


def is_sample(cfg: ReportConfig) -> Column:
    return F.lower(F.col("orderType")).eqNullSafe(F.lit(cfg.sample_type))


def aliased_type(cfg: ReportConfig, apply_aliases: bool = True) -> Column:
    """Order type with the configured aliases (any case) replaced; other
    values keep their text."""
    t = F.col("orderType")
    if not apply_aliases or not cfg.type_aliases:
        return t
    return F.when(F.lower(t).isin(*cfg.type_aliases), F.lit(cfg.alias_target)).otherwise(t)


def in_scope(rules: LineRules, cfg: ReportConfig) -> Column:
    """The report's filters; NULLs pass every filter."""
    keep = F.lit(True)
    if rules.drop_samples:
        keep = keep & ~is_sample(cfg)
    if rules.drop_placeholder_install:
        keep = keep & not_equal_null_safe(F.col("installationDate"), cfg.placeholder_date)
    if rules.drop_empty_material:
        keep = keep & not_equal_null_safe(F.col("material"), "")
    return keep


def _lead_time(cfg: ReportConfig, d: dict[str, Column]) -> Column:
    return business_lead_time(d["_received"], d["_installed"], cfg.working_holidays(), cfg.reversed_range)


def dimension_column(rules: LineRules, cfg: ReportConfig, d: dict[str, Column] | None = None) -> Column:
    d = d or derived_columns(cfg)
    kind = rules.dimension
    if kind == "type":
        return d["_type"] if rules.apply_aliases and cfg.type_aliases else F.col("orderType")
    if kind == "region":
        return F.col("regionName")
    if kind == "material":
        return d["_material"]
    if kind == "lead":
        return _lead_time(cfg, d)
    if kind == "none":
        return F.lit(None).cast("string")
    return F.col(kind)


def derived_columns(cfg: ReportConfig) -> dict[str, Column]:
    """Cleaned values shared by the reports, as expressions over the raw
    event columns. A plan that builds several reports from one scan
    projects these once and passes :func:`derived_refs` to
    :func:`line_columns`, so each value is parsed once per row."""
    return {
        "_sqft_empty_zero": whole_quantity("itemQuantity", True),
        "_sqft_strict": whole_quantity("itemQuantity", False),
        "_installed": installed_day("installationDate"),
        "_received": received_day("receivedDate"),
        "_type": aliased_type(cfg, True),
        "_material": fold_case("material"),
    }


def derived_refs(cfg: ReportConfig) -> dict[str, Column]:
    return {name: F.col(name) for name in derived_columns(cfg)}


def invalid_reason(rules: LineRules, cfg: ReportConfig, d: dict[str, Column] | None = None) -> Column:
    """The first reason the row cannot be used by this report, or NULL."""
    d = d or derived_columns(cfg)
    q = F.col("itemQuantity")
    sqft = d["_sqft_empty_zero"] if rules.empty_quantity_is_zero else d["_sqft_strict"]
    reason = F.when(F.col("eventDate").isNull(), F.lit(REASON_EVENT_DATE_NULL))
    if not rules.empty_quantity_is_zero:
        reason = reason.when(q == "", F.lit(REASON_QUANTITY_EMPTY))
    reason = reason.when(sqft.isNull(), F.lit(REASON_QUANTITY_INVALID))
    if rules.require_material:
        reason = reason.when(F.col("material").isNull(), F.lit(REASON_MATERIAL_NULL))
    if rules.require_days:
        reason = reason.when(d["_installed"].isNull(), F.lit(REASON_INSTALLATION_DATE_INVALID)).when(
            d["_received"].isNull(), F.lit(REASON_RECEIVED_DATE_INVALID)
        )
    return reason


def line_columns(
    rules: LineRules, cfg: ReportConfig, d: dict[str, Column] | None = None
) -> dict[str, Column]:
    """Column expressions of a report's lines.

    ``scope`` tells whether the row passes the filters, ``reason`` why a row
    in scope is invalid, ``keyed`` whether a valid row has the keys the
    report groups by. The remaining entries are the cleaned line. ``d``
    holds the shared cleaned values (:func:`derived_columns` by default).
    """
    d = d or derived_columns(cfg)
    if rules.missing_order not in ("zero", "drop", "keep"):
        raise ValueError(f"unknown missing_order rule: {rules.missing_order}")
    order = F.col("orderNumber")
    if rules.missing_order == "zero":
        order = F.coalesce(order, F.lit(0))
    dimension = dimension_column(rules, cfg, d)
    keyed = F.lit(True)
    if rules.missing_order == "drop":
        keyed = keyed & F.col("orderNumber").isNotNull()
    if rules.require_status:
        keyed = keyed & F.col("orderStatus").isNotNull()
    if rules.require_dimension:
        keyed = keyed & dimension.isNotNull()
    return {
        "scope": in_scope(rules, cfg),
        "reason": invalid_reason(rules, cfg, d),
        "keyed": keyed,
        "eventDay": event_day("eventDate"),
        "orderNumber": order,
        "status": F.col("orderStatus"),
        "dimension": dimension,
        "sqft": d["_sqft_empty_zero"] if rules.empty_quantity_is_zero else d["_sqft_strict"],
    }


def prepared_events(events: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The event columns plus the shared cleaned values, each parsed once.

    Keeping the parse in its own projection lets the optimizer evaluate a
    parsed day once per row even where a report uses it many times (the
    business-day count refers to each day about ten times). The quantity
    is parsed once; the empty-as-zero reading is derived from it."""
    parsed = {n: c for n, c in derived_columns(cfg).items() if n != "_sqft_empty_zero"}
    base = events.select(*[F.col(c) for c in EVENT_COLUMNS], *[c.alias(n) for n, c in parsed.items()])
    empty_zero = F.when(F.col("itemQuantity") == "", F.lit(0).cast("long")).otherwise(F.col("_sqft_strict"))
    return base.withColumn("_sqft_empty_zero", empty_zero)


def report_lines(
    events: DataFrame,
    rules: LineRules,
    cfg: ReportConfig,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Valid, keyed lines of one report:
    ``eventDay, orderNumber, status, dimension, sqft`` and any ``extra``
    columns (expressions over the event columns)."""
    extra = extra or {}
    # Cheap tests first: quantities and days are read only for rows that pass
    # the filters and have their keys, and once for each row.
    cheap = line_columns(rules, cfg)
    base = events.where(cheap["scope"] & cheap["keyed"]).select(
        *[F.col(c) for c in EVENT_COLUMNS],
        *[c.alias(f"_extra_{n}") for n, c in extra.items()],
    )
    derived = derived_columns(cfg)
    read = ["_sqft_empty_zero" if rules.empty_quantity_is_zero else "_sqft_strict"]
    if rules.require_days or rules.dimension == "lead":
        read += ["_installed", "_received"]
    base = with_values(base, {n: derived[n] for n in read})
    cols = line_columns(rules, cfg, derived | {n: F.col(n) for n in read})
    return base.where(cols["reason"].isNull()).select(
        *[cols[k].alias(k) for k in LINE_KEYS], *[F.col(f"_extra_{n}").alias(n) for n in extra]
    )


def report_quarantine(events: DataFrame, rules: LineRules, cfg: ReportConfig) -> DataFrame:
    """Rows a report leaves out as invalid: ``reason`` and the 15 event
    columns, unchanged; repeated rows repeat."""
    cols = line_columns(rules, cfg)
    reason = cols["reason"]
    return events.where(cols["scope"] & reason.isNotNull()).select(
        reason.alias("reason"), *[F.col(c) for c in EVENT_COLUMNS]
    )
