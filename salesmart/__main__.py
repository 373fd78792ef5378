"""Command line: run a report, a report pack, a warehouse load or a merge.

    python -m salesmart report report_by_subcategory --warehouse /data/wh --start 2021-01-01 --end 2021-12-31 --out /data/out
    python -m salesmart pack --warehouse /data/wh --start 2021-01-01 --end 2021-12-31 --out /data/packs/2021
    python -m salesmart load --extract /data/landing --warehouse /data/wh
    python -m salesmart merge --extract /data/landing --warehouse /data/wh

Reports are written as Parquet to `--out` (or shown when it is left out).
The session's `spark.checkpoint.dir` must name shared storage; pass it with
`--checkpoint-dir` when spark-submit does not.
"""

from __future__ import annotations

import argparse

from salesmart.plans import analytics, audits, dashboard, insights, reports, warehouse
from salesmart.session import build_session

PERIOD_JOBS = {
    **{name: getattr(reports, name) for name in reports.__all__},
    "totals_formatted": dashboard.totals_formatted,
    "segment_share": dashboard.segment_share,
    "state_map": dashboard.state_map,
    "period_comparison": dashboard.period_comparison,
    "breakdown_reconciliation": dashboard.breakdown_reconciliation,
    "top_products_by_state": dashboard.top_products_by_state,
    "approx_distinct_customers_by_state": analytics.approx_distinct_customers_by_state,
    "approx_sale_quantiles_by_subcategory": analytics.approx_sale_quantiles_by_subcategory,
    "report_by_region": insights.report_by_region,
    "ship_delay_by_shipmode": insights.ship_delay_by_shipmode,
    "discount_band_statement": insights.discount_band_statement,
    "report_by_segment": insights.report_by_segment,
    "sales_by_weekday": insights.sales_by_weekday,
}
"""Jobs that take a period."""

WHOLE_JOBS = {
    "totals_by_month": dashboard.totals_by_month,
    "segment_share_by_month": dashboard.segment_share_by_month,
    "subcategory_report_by_month": dashboard.subcategory_report_by_month,
    "state_map_by_year": dashboard.state_map_by_year,
    "star_orphan_keys": audits.star_orphan_keys,
    "dimension_key_duplicates": audits.dimension_key_duplicates,
    "calendar_gaps": audits.calendar_gaps,
    "duplicate_fact_lines": audits.duplicate_fact_lines,
    "cost_profit_mismatch": audits.cost_profit_mismatch,
    "customer_id_conflicts": audits.customer_id_conflicts,
    "new_customers_by_month": insights.new_customers_by_month,
    "customer_identity_groups": analytics.customer_identity_groups,
    "product_identity_groups": analytics.product_identity_groups,
}
"""Jobs over the whole star."""


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__.splitlines()[0])
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and staged tables")
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="run one report or audit")
    report.add_argument("name", choices=sorted({**PERIOD_JOBS, **WHOLE_JOBS}))
    pack = commands.add_parser("pack", help="publish the twelve reports of one period")
    for sub in (report, pack):
        sub.add_argument("--warehouse", required=True)
        sub.add_argument("--start")
        sub.add_argument("--end")
        sub.add_argument("--out")
    for name in ("load", "merge"):
        sub = commands.add_parser(name, help=f"{name} an extract into the warehouse")
        sub.add_argument("--extract", required=True, help="folder holding order_lines and state_codes")
        sub.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(**conf)
    if args.command == "report":
        if args.name in PERIOD_JOBS:
            df = PERIOD_JOBS[args.name](spark, args.warehouse, args.start, args.end)
        else:
            df = WHOLE_JOBS[args.name](spark, args.warehouse)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "pack":
        dashboard.dashboard_report_pack(spark, args.warehouse, args.start, args.end, target=args.out).show()
    elif args.command == "load":
        warehouse.warehouse_load(spark, args.extract, args.warehouse).show()
    else:
        warehouse.warehouse_incremental_merge(
            spark, args.warehouse, args.warehouse, extract_source=args.extract
        ).groupBy("origin").count().show()


if __name__ == "__main__":
    main()
