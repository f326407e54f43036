"""The nine alert rules, the ranked feed, tier counts and active alerts.

Every rule is defined once, as a Spark SQL expression over a one-row
*summary* of the ledger, so a single rule and the feed cannot drift apart.
The summary reads the ledger in four narrow aggregate passes (see
``alert_summary``) whatever the number of rules; the feed then expands the
fired rules from that single row, and no ledger row is ever joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_THRESHOLDS, MONTH_NAMES, TIERS, Thresholds
from ledgerlens.operators.calendar import anchors_value
from ledgerlens.operators.scopes import (
    DIVERSE_SQL,
    EXPENSE_SQL,
    PAYMENT_SQL,
    VENDOR_SQL,
)

TIER_RANK = dict(TIERS)
RULES = (
    "overdue",
    "upcoming",
    "missing_receipts",
    "approval_backlog",
    "budget_pace",
    "chronic_late",
    "concentration",
    "diversity_strength",
    "diversity_gap",
)
ALERT_SCHEMA = (
    "rule_id string, rule_order int, tier string, tier_rank int, title string, "
    "detail string, n bigint, amount decimal(28,2), value double, value2 double, "
    "subjects string"
)
ALERT_COLUMNS = tuple(f.split()[0] for f in ALERT_SCHEMA.split(", "))

MONTHS_SQL = "array(" + ", ".join(f"'{m}'" for m in MONTH_NAMES) + ")"
ZERO = "CAST(0 AS DECIMAL(18,2))"


def _money(x: str) -> str:
    return f"concat('$', format_number({x}, 2))"


def _pct(x: str) -> str:
    return f"concat(format_number({x}, 1), '%')"


def _num(x: float) -> str:
    return f"{x:g}"


def _ledger_totals(anchored: DataFrame, th: Thresholds) -> DataFrame:
    """Global conditional counts and sums, the upcoming vendor list and the
    current month's pace inputs: one aggregate without grouping keys."""
    pending = "payment_status = 'Pending'"
    upcoming = (
        f"coalesce({pending} AND due_date >= _anchor.as_of "
        f"AND due_date <= date_add(_anchor.as_of, {int(th.upcoming_days)}), false)"
    )
    marked = anchored.selectExpr(
        "src_file",
        "line_no",
        "day",
        "monthly_budget",
        "_anchor",
        f"coalesce(amount_spent, {ZERO}) AS _amt",
        f"coalesce({pending} AND due_date < _anchor.as_of, false) AS _overdue",
        f"{upcoming} AS _upcoming",
        f"CASE WHEN {upcoming} THEN vendor_name END AS _up_name",
        f"coalesce({EXPENSE_SQL} AND receipt_attached = 'No', false) AS _missing",
        f"coalesce({EXPENSE_SQL} AND approval_status = 'Pending Review', false) AS _waiting",
        f"{VENDOR_SQL} AS _vendor",
        f"{DIVERSE_SQL} AS _diverse",
        f"coalesce({VENDOR_SQL} AND local_vendor = 'Yes', false) AS _local",
        "coalesce(year = _anchor.year AND month = _anchor.month, false) AS _current",
    )
    sums = {
        "overdue_amt": "_overdue",
        "upcoming_amt": "_upcoming",
        "missing_amt": "_missing",
        "waiting_amt": "_waiting",
        "vendor_amt": "_vendor",
        "diverse_amt": "_diverse",
        "spent": "_current",
    }
    counts = {
        "overdue_n": "_overdue",
        "upcoming_n": "_upcoming",
        "missing_n": "_missing",
        "waiting_n": "_waiting",
        "vendor_n": "_vendor",
        "local_n": "_local",
    }
    return marked.agg(
        *[F.expr(f"count_if({flag})").alias(name) for name, flag in counts.items()],
        *[
            F.expr(f"coalesce(sum(CASE WHEN {flag} THEN _amt END), CAST(0 AS DECIMAL(28,2)))").alias(
                name
            )
            for name, flag in sums.items()
        ],
        F.expr("listagg(_up_name, ', ') WITHIN GROUP (ORDER BY src_file, line_no)").alias(
            "upcoming_names"
        ),
        F.expr("max(CASE WHEN _current THEN day END)").alias("days_elapsed"),
        F.expr(
            "min_by(monthly_budget, CASE WHEN _current THEN struct(src_file, line_no) END)"
        ).alias("budget"),
        F.expr("max(_anchor)").alias("_anchor"),
    )


# Counts and sums per vendor that the vendor rules read.
VENDOR_FIGURES = {
    "pay_n": f"count_if({PAYMENT_SQL})",
    "late_n": f"count_if(coalesce({PAYMENT_SQL} AND on_time = 'No', false))",
    "answered_n": f"count_if({PAYMENT_SQL} AND on_time IS NOT NULL)",
    "vendor_n": f"count_if({VENDOR_SQL})",
    "vendor_amt": f"coalesce(sum(CASE WHEN {VENDOR_SQL} THEN coalesce(amount_spent, {ZERO}) END), CAST(0 AS DECIMAL(28,2)))",
}


def fold_vendors(per: DataFrame, th: Thresholds, *keys: str) -> DataFrame:
    """``chronic_n``, ``chronic_names``, ``top`` and ``named_amt`` (per ``keys``)
    from one row per vendor with the ``VENDOR_FIGURES``."""
    chronic = (
        f"(pay_n > 0 AND answered_n >= {int(th.chronic_min_n)} "
        f"AND try_divide(CAST(late_n AS DOUBLE), CAST(pay_n AS DOUBLE)) >= {float(th.chronic_min_rate)!r})"
    )
    marked = per.selectExpr(
        *keys,
        f"CASE WHEN {chronic} THEN CAST(late_n AS DOUBLE) / CAST(pay_n AS DOUBLE) END AS _c_rate",
        f"CASE WHEN {chronic} THEN vendor_name END AS _c_name",
        "vendor_n > 0 AS _named",
        "vendor_name",
        "vendor_amt",
    ).selectExpr(
        *keys,
        "_c_rate",
        "_c_name",
        "concat(_c_name, ' (', CAST(CAST(bround(_c_rate * 100.0, 0) AS BIGINT) AS STRING), "
        "'% late)') AS _c_item",
        "CASE WHEN _named THEN struct(vendor_name, vendor_amt) END AS _top",
        "CASE WHEN _named THEN struct(-vendor_amt AS k, vendor_name) END AS _top_order",
        "CASE WHEN _named THEN vendor_amt END AS _named_amt",
    )
    return marked.groupBy(*keys).agg(
        F.expr("count(_c_name)").alias("chronic_n"),
        F.expr(
            "listagg(_c_item, ', ') WITHIN GROUP (ORDER BY _c_rate DESC, _c_name ASC)"
        ).alias("chronic_names"),
        F.expr("min_by(_top, _top_order)").alias("top"),
        F.expr("sum(_named_amt)").alias("named_amt"),
    )


def _vendor_fold(ledger: DataFrame, th: Thresholds) -> Column:
    """Scalar struct of ``fold_vendors`` from one hash aggregate per vendor (counts
    and sums only, combined map-side)."""
    per = (
        ledger.where("vendor_name IS NOT NULL")
        .groupBy("vendor_name")
        .agg(*[F.expr(sql).alias(name) for name, sql in VENDOR_FIGURES.items()])
    )
    return fold_vendors(per, th).select(F.struct("*")).scalar()


def first_seen_approvers(ledger: DataFrame) -> Column:
    """Scalar: distinct approvers of pending expenses, each placed where it
    first appears in file order, comma separated. The pending filter runs
    before grouping (and reaches the scan), so the grouped rows are few."""
    firsts = (
        ledger.where(
            f"{EXPENSE_SQL} AND approval_status = 'Pending Review' AND approver IS NOT NULL"
        )
        .groupBy("approver")
        .agg(F.expr("min(struct(src_file, line_no))").alias("first_seen"))
    )
    return firsts.select(
        F.expr("listagg(approver, ', ') WITHIN GROUP (ORDER BY first_seen)")
    ).scalar()


def alert_summary(ledger: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One row holding every figure the rules read.

    Four narrow passes, each an aggregate Spark can hash or run without
    grouping keys: the as-of anchors (``calendar.anchors``), the global
    totals, one hash aggregate per vendor (partial aggregation combines a
    dominant vendor's rows map-side) and one per approver of the few pending
    expenses. Every scalar is attached once, as a column, so each pass runs
    once per plan.
    """
    anchored = ledger.withColumn("_anchor", anchors_value(ledger))
    totals = _ledger_totals(anchored, th)
    withs = totals.withColumn("_vendors", _vendor_fold(ledger, th)).withColumn(
        "approvers", first_seen_approvers(ledger)
    )
    return rule_inputs(withs)


def rule_inputs(figures: DataFrame, *keys: str) -> DataFrame:
    """What the rules read (after ``keys``), from the ledger's totals, its
    ``_anchor``, the folded ``_vendors`` and the ``approvers``."""
    dim = "day(last_day(make_date(_anchor.year, _anchor.month, 1)))"
    return figures.selectExpr(
        *keys,
        "overdue_n",
        "overdue_amt",
        "upcoming_n",
        "upcoming_amt",
        "upcoming_names",
        "missing_n",
        "missing_amt",
        "waiting_n",
        "waiting_amt",
        "try_divide(CAST(diverse_amt AS DOUBLE), nullif(CAST(vendor_amt AS DOUBLE), 0.0)) * 100.0"
        " AS diverse_pct",
        "try_divide(CAST(local_n AS DOUBLE), nullif(CAST(vendor_n AS DOUBLE), 0.0)) * 100.0"
        " AS local_pct",
        "approvers",
        "CASE WHEN _anchor.month IS NOT NULL THEN named_struct("
        "'year', _anchor.year, 'month', _anchor.month, 'budget', budget, 'projected', "
        f"CASE WHEN days_elapsed IS NOT NULL AND days_elapsed != 0 "
        f"THEN CAST(spent AS DOUBLE) / days_elapsed * {dim} ELSE 0.0 END) END AS pace",
        "named_struct('n', _vendors.chronic_n, 'names', _vendors.chronic_names) AS chronic",
        "CASE WHEN _vendors.top IS NOT NULL THEN named_struct("
        "'vendor_name', _vendors.top.vendor_name, 'share_pct', "
        "try_divide(CAST(_vendors.top.vendor_amt AS DOUBLE), "
        "nullif(CAST(_vendors.named_amt AS DOUBLE), 0.0)) * 100.0) END AS top_vendor",
    )


# --------------------------------------------------------------------------
# Rules: each is a SQL expression giving the alert struct, or null when the
# rule does not fire. Titles and details state the figures in plain words.
# --------------------------------------------------------------------------


def _alert_sql(
    rule_id: str,
    tier: str,
    title: str,
    detail: str,
    n: str = "NULL",
    amount: str = "NULL",
    value: str = "NULL",
    value2: str = "NULL",
    subjects: str = "NULL",
) -> str:
    """SQL for one alert struct; ``tier`` is a SQL expression."""
    rank = " ".join(f"WHEN '{t}' THEN {r}" for t, r in TIERS)
    return (
        "named_struct("
        f"'rule_id', '{rule_id}', "
        f"'rule_order', CAST({RULES.index(rule_id) + 1} AS INT), "
        f"'tier', {tier}, "
        f"'tier_rank', CAST(CASE {tier} {rank} END AS INT), "
        f"'title', {title}, "
        f"'detail', {detail}, "
        f"'n', CAST({n} AS BIGINT), "
        f"'amount', CAST({amount} AS DECIMAL(28,2)), "
        f"'value', CAST({value} AS DOUBLE), "
        f"'value2', CAST({value2} AS DOUBLE), "
        f"'subjects', CAST({subjects} AS STRING))"
    )


def rule_overdue(th: Thresholds) -> str:
    return "CASE WHEN overdue_n > 0 THEN " + _alert_sql(
        "overdue",
        "'critical'",
        "'Past-due invoices'",
        f"concat(CAST(overdue_n AS STRING), ' pending, total ', {_money('overdue_amt')})",
        n="overdue_n",
        amount="overdue_amt",
    ) + " END"


def rule_upcoming(th: Thresholds) -> str:
    return "CASE WHEN upcoming_n > 0 THEN " + _alert_sql(
        "upcoming",
        "'warning'",
        "'Invoices due soon'",
        f"concat(CAST(upcoming_n AS STRING), ' within {int(th.upcoming_days)} days, total ', {_money('upcoming_amt')}, coalesce(concat(': ', upcoming_names), ''))",
        n="upcoming_n",
        amount="upcoming_amt",
        subjects="upcoming_names",
    ) + " END"


def rule_missing_receipts(th: Thresholds) -> str:
    tier = (
        f"(CASE WHEN missing_amt > {float(th.receipts_critical_over)!r} THEN 'critical' "
        "ELSE 'warning' END)"
    )
    return "CASE WHEN missing_n > 0 THEN " + _alert_sql(
        "missing_receipts",
        tier,
        "'Receipts missing'",
        f"concat(CAST(missing_n AS STRING), ' expenses, total ', {_money('missing_amt')})",
        n="missing_n",
        amount="missing_amt",
    ) + " END"


def rule_approval_backlog(th: Thresholds) -> str:
    return "CASE WHEN waiting_n > 0 THEN " + _alert_sql(
        "approval_backlog",
        "'warning'",
        "'Approvals open'",
        f"concat(CAST(waiting_n AS STRING), ' expenses, total ', {_money('waiting_amt')}, coalesce(concat(': ', approvers), ''))",
        n="waiting_n",
        amount="waiting_amt",
        subjects="approvers",
    ) + " END"


def rule_budget_pace(th: Thresholds) -> str:
    name = f"try_element_at({MONTHS_SQL}, pace.month)"
    return (
        "CASE WHEN pace.budget IS NOT NULL AND pace.projected > CAST(pace.budget AS DOUBLE) THEN "
        + _alert_sql(
            "budget_pace",
            "'critical'",
            "'Month heading over budget'",
            f"concat({name}, ': ', {_money('pace.projected')}, ' projected, ', {_money('pace.budget')}, ' budgeted')",
            amount="pace.budget",
            value="pace.projected",
            subjects=name,
        )
        + " END"
    )


def rule_chronic_late(th: Thresholds) -> str:
    return "CASE WHEN chronic.n > 0 THEN " + _alert_sql(
        "chronic_late",
        "'warning'",
        "'Vendors usually paid late'",
        "concat(CAST(chronic.n AS STRING), ' in all: ', chronic.names)",
        n="chronic.n",
        subjects="chronic.names",
    ) + " END"


def rule_concentration(th: Thresholds) -> str:
    return f"CASE WHEN top_vendor.share_pct > {float(th.concentration_over_pct)!r} THEN " + _alert_sql(
        "concentration",
        "'recommendation'",
        "'Largest vendor share'",
        f"concat(top_vendor.vendor_name, ': ', {_pct('top_vendor.share_pct')}, ' of named-vendor spend')",
        value="top_vendor.share_pct",
        subjects="top_vendor.vendor_name",
    ) + " END"


def _strength_sql(th: Thresholds) -> str:
    return (
        f"(diverse_pct IS NOT NULL AND local_pct IS NOT NULL "
        f"AND diverse_pct >= {float(th.strength_diverse_pct)!r} "
        f"AND local_pct >= {float(th.strength_local_pct)!r})"
    )


def rule_diversity_strength(th: Thresholds) -> str:
    return f"CASE WHEN {_strength_sql(th)} THEN " + _alert_sql(
        "diversity_strength",
        "'strength'",
        "'Vendor mix above both targets'",
        f"concat('diverse-owned ', {_pct('diverse_pct')}, ' of spend, local ', {_pct('local_pct')}, ' of transactions')",
        value="diverse_pct",
        value2="local_pct",
    ) + " END"


def rule_diversity_gap(th: Thresholds) -> str:
    return (
        f"CASE WHEN NOT coalesce({_strength_sql(th)}, false) AND diverse_pct IS NOT NULL "
        f"AND diverse_pct < {float(th.gap_under_pct)!r} THEN "
        + _alert_sql(
            "diversity_gap",
            "'recommendation'",
            "'Diverse-owned share under the floor'",
            f"concat({_pct('diverse_pct')}, ' of vendor spend, floor {_num(th.gap_under_pct)}%')",
            value="diverse_pct",
        )
        + " END"
    )


RULE_BUILDERS = {
    "overdue": rule_overdue,
    "upcoming": rule_upcoming,
    "missing_receipts": rule_missing_receipts,
    "approval_backlog": rule_approval_backlog,
    "budget_pace": rule_budget_pace,
    "chronic_late": rule_chronic_late,
    "concentration": rule_concentration,
    "diversity_strength": rule_diversity_strength,
    "diversity_gap": rule_diversity_gap,
}


def fired_alerts(summary: DataFrame, rules: tuple[str, ...], th: Thresholds, *keys: str) -> DataFrame:
    """The alerts that fire on each row of rule inputs, after its ``keys``."""
    structs = ", ".join(RULE_BUILDERS[r](th) for r in rules)
    return summary.selectExpr(*keys, f"inline(filter(array({structs}), a -> a IS NOT NULL))")


def evaluate_rule(
    ledger: DataFrame, rule_id: str, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Zero or one alert row for one rule."""
    return fired_alerts(alert_summary(ledger, th), (rule_id,), th)


def alert_overdue(ledger: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return evaluate_rule(ledger, "overdue", th)


def alert_upcoming(ledger: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return evaluate_rule(ledger, "upcoming", th)


def alert_missing_receipts(ledger: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return evaluate_rule(ledger, "missing_receipts", th)


def alert_approval_backlog(ledger: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return evaluate_rule(ledger, "approval_backlog", th)


def alert_budget_pace(ledger: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return evaluate_rule(ledger, "budget_pace", th)


def alert_chronic_late(ledger: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return evaluate_rule(ledger, "chronic_late", th)


def alert_concentration(ledger: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return evaluate_rule(ledger, "concentration", th)


def alert_diversity_strength(
    ledger: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    return evaluate_rule(ledger, "diversity_strength", th)


def alert_diversity_gap(ledger: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return evaluate_rule(ledger, "diversity_gap", th)


def alert_feed(
    ledger: DataFrame,
    alert_tiers: DataFrame | None = None,
    th: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Every fired alert, ranked by tier then rule order, with ``position``."""
    return ranked(fired_alerts(alert_summary(ledger, th), RULES, th), alert_tiers)


def ranked(fired: DataFrame, alert_tiers: DataFrame | None = None) -> DataFrame:
    """``fired`` alerts with their ``position``. ``tier_rank`` comes from the tier
    table when one is given. The window that numbers positions sees at most nine rows."""
    if alert_tiers is not None:
        ranks = alert_tiers.select("tier", F.col("tier_rank").cast("int").alias("_rank"))
        fired = fired.join(ranks, "tier", "left").withColumn(
            "tier_rank", F.coalesce("_rank", "tier_rank")
        )
    order = Window.orderBy("tier_rank", "rule_order")
    return fired.select(
        *ALERT_COLUMNS, F.row_number().over(order).cast("int").alias("position")
    )


def alert_tier_counts(feed: DataFrame, alert_tiers: DataFrame) -> DataFrame:
    """Fired alerts per tier, zeros included: one row per tier-table row."""
    counts = feed.groupBy("tier").agg(F.count(F.lit(1)).alias("n"))
    return alert_tiers.join(counts, "tier", "left").select(
        "tier",
        F.col("tier_rank").cast("int").alias("tier_rank"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def active_alerts(feed: DataFrame) -> DataFrame:
    """The critical and warning rows of the ranked feed, unchanged."""
    return feed.where(F.col("tier").isin("critical", "warning"))
