"""The dashboard reports: order count and square feet per day and status,
split by order type, region, business-day lead time or material.

Dense reports (type, region, status) cover every cell of a fixed calendar
and return 0 for empty cells. Sparse reports (lead time, material, complete
records) return observed cells only. All of them count distinct orders per
cell in two aggregation steps and read only the event columns they use.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabline.config import DEFAULT, ReportConfig
from slabline.functions.dates import business_lead_time, calendar_lead_time, installed_day, received_day
from slabline.functions.text import event_day
from slabline.operators.aggregation import count_orders, order_totals
from slabline.operators.calendar import (
    calendar_grid,
    densify,
    in_calendar_text,
)
from slabline.operators.lines import (
    ALL_ROWS_BY_REGION,
    ALL_ROWS_BY_TYPE,
    ALL_ROWS_WITH_DAYS,
    COMPLETE_TYPE_LINES,
    LEAD_LINES,
    MATERIAL_LINES,
    REGION_LINES,
    STATUS_LINES,
    TYPE_LINES,
    LineRules,
    derived_refs,
    line_columns,
    prepared_events,
    report_lines,
    report_quarantine,
)
from slabline.schema import EVENT_COLUMNS

CELL = ("eventDay", "status", "dimension")


@dataclass(frozen=True)
class ReportSpec:
    """How a report is built: its row rules, the event columns it keeps
    beside the line (``extra``), whether its lines are restricted to the
    calendar grid (``dense``), and how its rows come from the per-order
    totals (``build``)."""

    rules: LineRules
    build: Callable[[DataFrame, ReportConfig], DataFrame]
    dense_values: Callable[[ReportConfig], Sequence[str]] | None = None
    extra: tuple[tuple[str, str], ...] = ()
    restrict: tuple[tuple[str, Callable[[ReportConfig], Sequence[str]]], ...] = ()
    no_aliases: bool = False
    on_calendar: bool = False

    @property
    def on_grid(self) -> bool:
        return self.on_calendar or self.dense_values is not None or bool(self.restrict)

    @property
    def keys(self) -> tuple[str, ...]:
        return CELL + tuple(name for name, _ in self.extra)

    def config(self, cfg: ReportConfig) -> ReportConfig:
        return cfg.with_options(type_aliases=()) if self.no_aliases else cfg


def _grid_condition(spec: ReportSpec, cfg: ReportConfig, line: dict[str, Column] | None = None) -> Column:
    """Lines that can land on the grid, tested on raw columns before any
    parsing or shuffle; the grid join does the exact match."""
    line = line or {}
    day = line.get("eventDay", F.col("eventDay"))
    status = line.get("status", F.col("status"))
    cond = in_calendar_text(day, cfg.calendar_start, cfg.calendar_end) & status.isin(*cfg.statuses)
    if spec.dense_values is not None:
        cond = cond & line.get("dimension", F.col("dimension")).isin(*spec.dense_values(cfg))
    for name, values in spec.restrict:
        cond = cond & line.get(name, F.col(name)).isin(*values(cfg))
    return cond


def _line_columns(spec: ReportSpec, cfg: ReportConfig) -> tuple[dict[str, Column], dict[str, Column]]:
    cols = line_columns(spec.rules, cfg, derived_refs(cfg))
    line = {k: cols[k] for k in ("eventDay", "orderNumber", "status", "dimension", "sqft")}
    line.update({name: F.col(f"_extra_{name}") for name, _ in spec.extra})
    return cols, line


def _prepared(events: DataFrame, spec: ReportSpec, cfg: ReportConfig) -> DataFrame:
    prepared = prepared_events(events, cfg)
    for name, c in spec.extra:
        prepared = prepared.withColumn(f"_extra_{name}", F.col(c))
    return prepared


def report_totals(events: DataFrame, spec: ReportSpec, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Square feet per cell and order of a report's valid lines.

    Only the cheap conditions (filters, keys, grid) run before the scan's
    projection. Validity, which needs the parsed values, is folded into
    the aggregation (sum of valid lines, groups kept when they have one):
    a condition on an aggregate is never pushed back below it, so each
    value is parsed once per row."""
    cfg = spec.config(cfg)
    cols, line = _line_columns(spec, cfg)
    keep = cols["scope"] & cols["keyed"]
    if spec.on_grid:
        keep = keep & _grid_condition(spec, cfg, line)
    lines = _prepared(events, spec, cfg).where(keep).select(
        *[c.alias(n) for n, c in line.items()], cols["reason"].isNull().alias("_valid")
    )
    totals = lines.groupBy(*spec.keys, "orderNumber").agg(
        F.sum(F.when(F.col("_valid"), F.col("sqft"))).alias("Sqrft"),
        F.max("_valid").alias("_valid"),
    )
    return totals.where(F.col("_valid")).drop("_valid")


def build_report(events: DataFrame, spec: ReportSpec, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return spec.build(report_totals(events, spec, cfg), spec.config(cfg))


def totals_and_rejects(events: DataFrame, spec: ReportSpec, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One scan, one aggregation: the report's per-order totals (rows with
    a NULL ``reason``) and its rejected rows, with the 15 event columns in
    ``row``. A number of its own keeps each rejected row apart, so many
    equal ones spread over all tasks.

    Only the filters and, for grid reports, the cheap grid test run before
    the projection; rows that miss their keys are dropped by
    :func:`valid_totals` after the aggregation."""
    cfg = spec.config(cfg)
    cols, line = _line_columns(spec, cfg)
    reason = cols["reason"]
    keep = cols["scope"]
    if spec.on_grid:
        keep = keep & (_grid_condition(spec, cfg, line) | reason.isNotNull())
    tagged = _prepared(events, spec, cfg).where(keep).select(
        reason.alias("reason"),
        *[c.alias(n) for n, c in line.items()],
        F.when(reason.isNotNull(), F.struct(*[F.col(c) for c in EVENT_COLUMNS])).alias("row"),
        F.when(reason.isNotNull(), F.monotonically_increasing_id()).alias("rejected"),
    )
    return tagged.groupBy("reason", *spec.keys, "orderNumber", "row", "rejected").agg(F.sum("sqft").alias("Sqrft"))


def _keyed_totals(spec: ReportSpec) -> Column:
    """The report's key requirements, tested on the aggregated keys."""
    rules = spec.rules
    cond = F.lit(True)
    if rules.missing_order == "drop":
        cond = cond & F.col("orderNumber").isNotNull()
    if rules.require_status:
        cond = cond & F.col("status").isNotNull()
    if rules.require_dimension:
        cond = cond & F.col("dimension").isNotNull()
    return cond


def valid_totals(agg: DataFrame, spec: ReportSpec) -> DataFrame:
    return agg.where(F.col("reason").isNull() & _keyed_totals(spec)).select(*spec.keys, "orderNumber", "Sqrft")


def rejected_rows(agg: DataFrame) -> DataFrame:
    """Every rejected row with its reason."""
    return agg.where(F.col("reason").isNotNull()).select("reason", "row.*")


def _named(df: DataFrame, dimension: str) -> DataFrame:
    return df.select(
        "eventDay",
        "status",
        F.col("dimension").alias(dimension),
        F.col("orders").cast("long").alias("orders"),
        F.col("sqFt").cast("long").alias("sqFt"),
    )


def _dense_from_totals(values: Callable[[ReportConfig], Sequence[str]], name: str):
    def build(totals: DataFrame, cfg: ReportConfig) -> DataFrame:
        counted = count_orders(
            totals, CELL, zero_is_order=False, separate_zero=cfg.unnumbered == "separate"
        )
        domains = [("status", cfg.statuses), ("dimension", values(cfg))]
        grid = calendar_grid(totals.sparkSession, cfg.calendar_start, cfg.calendar_end, domains)
        dense = densify(grid, counted, CELL, ["orders", "sqFt"])
        return _named(dense, name)

    return build


def _status_from_totals(totals: DataFrame, cfg: ReportConfig) -> DataFrame:
    o = F.col("orderNumber")
    counted = totals.groupBy("eventDay", "status").agg(
        F.count(F.when(o != 0, o)).alias("orders"),
        F.sum("Sqrft").alias("sqFt"),
        F.sum(F.when(o == 0, F.col("Sqrft")).otherwise(F.lit(0))).alias("unnumbered_sqFt"),
    )
    domains = [("status", cfg.statuses)]
    grid = calendar_grid(totals.sparkSession, cfg.calendar_start, cfg.calendar_end, domains)
    dense = densify(
        grid, counted, ("eventDay", "status"), ["orders", "sqFt", "unnumbered_sqFt"]
    )
    return dense.select("eventDay", "status", "orders", "sqFt", "unnumbered_sqFt")


def _type_region_from_totals(totals: DataFrame, cfg: ReportConfig) -> DataFrame:
    keys = ("eventDay", "status", "dimension", "region")
    counted = count_orders(totals, keys, zero_is_order=False, separate_zero=False)
    domains = [("status", cfg.statuses), ("dimension", cfg.order_types), ("region", cfg.regions)]
    grid = calendar_grid(totals.sparkSession, cfg.calendar_start, cfg.calendar_end, domains)
    dense = densify(grid, counted, keys, ["orders", "sqFt"])
    return dense.select("eventDay", "status", F.col("dimension").alias("type"), "region", "orders", "sqFt")


def _sparse_from_totals(name: str):
    def build(totals: DataFrame, cfg: ReportConfig) -> DataFrame:
        return _named(count_orders(totals, CELL, zero_is_order=True, separate_zero=False), name)

    return build


def _complete_from_totals(totals: DataFrame, cfg: ReportConfig) -> DataFrame:
    return _named(count_orders(totals, CELL, zero_is_order=False, separate_zero=True), "type")


def _order_totals_output(name: str):
    def build(totals: DataFrame, cfg: ReportConfig) -> DataFrame:
        return totals.select(
            "eventDay",
            "orderNumber",
            F.col("status").alias("orderStatus"),
            F.col("dimension").alias(name),
            F.col("Sqrft").cast("long").alias("Sqrft"),
        )

    return build


TYPE_REPORT = ReportSpec(TYPE_LINES, _dense_from_totals(lambda c: c.order_types, "type"), lambda c: c.order_types)
REGION_REPORT = ReportSpec(REGION_LINES, _dense_from_totals(lambda c: c.regions, "region"), lambda c: c.regions)
STATUS_REPORT = ReportSpec(STATUS_LINES, _status_from_totals, on_calendar=True)
TYPE_REGION_REPORT = ReportSpec(
    TYPE_LINES,
    _type_region_from_totals,
    lambda c: c.order_types,
    extra=(("region", "regionName"),),
    restrict=(("region", lambda c: c.regions),),
)
LEAD_REPORT = ReportSpec(LEAD_LINES, _sparse_from_totals("leadTime"))
MATERIAL_REPORT = ReportSpec(MATERIAL_LINES, _sparse_from_totals("material"))
COMPLETE_REPORT = ReportSpec(COMPLETE_TYPE_LINES, _complete_from_totals, no_aliases=True)
ORDER_TOTALS_BY_TYPE = ReportSpec(ALL_ROWS_BY_TYPE, _order_totals_output("orderType"))
ORDER_TOTALS_BY_REGION = ReportSpec(ALL_ROWS_BY_REGION, _order_totals_output("regionName"))
ORDER_TOTALS_BY_MATERIAL = ReportSpec(MATERIAL_LINES, _order_totals_output("material"))


def daily_by_type(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Zero-filled daily orders and square feet per status and order type.

    Samples are dropped, configured aliases become the alias target, NULL
    order numbers count as unnumbered (0) and an empty quantity as 0.
    """
    return build_report(events, TYPE_REPORT, cfg)


def daily_by_region(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Zero-filled daily orders and square feet per status and region, over
    every non-sample order type (NULL type included)."""
    return build_report(events, REGION_REPORT, cfg)


def daily_by_status(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Zero-filled daily orders and square feet per status, with the part of
    the square feet that comes from unnumbered lines."""
    return build_report(events, STATUS_REPORT, cfg)


def daily_by_type_and_region(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Zero-filled daily orders and square feet per status, order type and
    region together; one row per cell, unnumbered lines included."""
    return build_report(events, TYPE_REGION_REPORT, cfg)


def daily_by_lead_time(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Daily orders and square feet per status and business-day lead time
    from receipt to installation. Samples and placeholder installation days
    are dropped; rows with unreadable days or quantities are invalid."""
    return build_report(events, LEAD_REPORT, cfg)


def daily_by_material(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Daily orders and square feet per status and lower-cased material.
    Samples and empty materials are dropped."""
    return build_report(events, MATERIAL_REPORT, cfg)


def complete_daily_by_type(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Type report over complete records only: samples, placeholder
    installation days and empty materials dropped; no aliases and no
    calendar. Unnumbered lines keep their own ``orders = 0`` row."""
    return build_report(events, COMPLETE_REPORT, cfg)


def order_totals_by_type(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Square feet per day, order, status and order type over every row,
    samples included; order 0 is an ordinary order."""
    return build_report(events, ORDER_TOTALS_BY_TYPE, cfg)


def order_totals_by_region(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Square feet per day, order, status and region over every row."""
    return build_report(events, ORDER_TOTALS_BY_REGION, cfg)


def order_totals_by_material(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Square feet per day, order, status and lower-cased material, under
    the material report's rules."""
    return build_report(events, ORDER_TOTALS_BY_MATERIAL, cfg)


LINE_COLUMNS = ("eventDay", "orderNumber", "Sqrft", "installationDate", "receivedDate", "leadTime", "orderStatus")


def judged_lines(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Every row, with ``reason`` NULL and the columns LINE_COLUMNS if its
    quantity and days can be read, else with the first reason and its 15
    event columns. Each value is parsed once."""
    refs = derived_refs(cfg)
    parsed = prepared_events(events, cfg).select(
        *EVENT_COLUMNS, "_sqft_strict", "_received", "_installed",
        line_columns(ALL_ROWS_WITH_DAYS, cfg, refs)["reason"].alias("reason"))
    valid = F.col("reason").isNull()
    return parsed.select(
        "reason",
        F.when(valid, event_day("eventDate")).alias("eventDay"),
        F.when(valid, F.col("_sqft_strict")).alias("Sqrft"),
        F.when(valid, calendar_lead_time("_received", "_installed")).alias("leadTime"),
        *[F.col(c) if c in LINE_COLUMNS else F.when(~valid, F.col(c)).alias(c) for c in EVENT_COLUMNS],
    )


def line_lead_times(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Calendar-day lead time of every valid row, ungrouped."""
    return judged_lines(events, cfg).where(F.col("reason").isNull()).select(*LINE_COLUMNS)


# Row rules of each named report, for quarantine listings.
REPORT_RULES = {
    "daily_orders_by_type": TYPE_LINES,
    "daily_orders_by_region": REGION_LINES,
    "daily_orders_by_status": STATUS_LINES,
    "daily_orders_by_lead_time": LEAD_LINES,
    "daily_orders_by_material": MATERIAL_LINES,
    "complete_daily_by_type": COMPLETE_TYPE_LINES,
    "order_totals_by_type": ALL_ROWS_BY_TYPE,
    "order_totals_by_region": ALL_ROWS_BY_REGION,
    "line_lead_times": ALL_ROWS_WITH_DAYS,
}


def quarantine_for(events: DataFrame, report: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Rows the named report leaves out as invalid, with the first reason."""
    return report_quarantine(events, REPORT_RULES[report], cfg)


def line_business_lead_times(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per row whose received and installation days read as days: business
    lead time under both reversed-range conventions, and the signed
    calendar-day difference. Repeated rows repeat."""
    holidays = cfg.working_holidays()
    days = events.select(
        "eventDate",
        "orderNumber",
        received_day("receivedDate").alias("received_day"),
        installed_day("installationDate").alias("installed_day"),
    ).where(F.col("received_day").isNotNull() & F.col("installed_day").isNotNull())
    return days.select(
        "eventDate",
        "orderNumber",
        "received_day",
        "installed_day",
        business_lead_time("received_day", "installed_day", holidays, "antisymmetric").alias(
            "lead_antisymmetric"
        ),
        business_lead_time("received_day", "installed_day", holidays, "exclude_end").alias("lead_exclude_end"),
        calendar_lead_time("received_day", "installed_day").cast("int").alias("calendar_days"),
    )


# Lead-time buckets of the heat map, in chart order.
LEAD_BUCKETS = ("<=0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "10", ">10")


def lead_bucket(lead: Column) -> Column:
    return (
        F.when(lead < 1, F.lit("<=0"))
        .when(lead > 10, F.lit(">10"))
        .otherwise(lead.cast("string"))
    )


def lead_time_histogram_dense(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Zero-filled daily histogram of business-day lead time per status in
    the buckets ``LEAD_BUCKETS``; order 0 counts as an order."""
    lines = report_lines(events, LEAD_LINES, cfg).withColumn("dimension", lead_bucket(F.col("dimension")))
    lines = lines.where(
        in_calendar_text(F.col("eventDay"), cfg.calendar_start, cfg.calendar_end)
        & F.col("status").isin(*cfg.statuses)
    )
    counted = count_orders(order_totals(lines, CELL), CELL, zero_is_order=True, separate_zero=False)
    domains = [("status", cfg.statuses), ("dimension", LEAD_BUCKETS)]
    grid = calendar_grid(events.sparkSession, cfg.calendar_start, cfg.calendar_end, domains)
    dense = densify(grid, counted, CELL, ["orders", "sqFt"])
    return _named(dense, "bucket")


__all__ = [
    "ReportSpec",
    "build_report",
    "totals_and_rejects",
    "daily_by_type",
    "daily_by_region",
    "daily_by_status",
    "daily_by_type_and_region",
    "daily_by_lead_time",
    "daily_by_material",
    "complete_daily_by_type",
    "order_totals_by_type",
    "order_totals_by_region",
    "order_totals_by_material",
    "line_lead_times",
    "quarantine_for",
    "valid_totals",
    "rejected_rows",
    "line_business_lead_times",
    "lead_time_histogram_dense",
]
