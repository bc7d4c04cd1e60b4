"""Run one report on a folder of raw tables and write it out.

    python -m vitalis.cli mortality_table /data/raw /data/out/mortality --format parquet

(with ``spark-submit``, submit this module's file with the same arguments). The
output is written with ``mode('overwrite')``; ``--partition-by`` gives one
folder per value of a column.
"""

from __future__ import annotations

import argparse
from inspect import signature
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitalis.plans import alerts, births, causes, corrections, deaths, demography, ingest, mortality, offices, population, surveillance
from vitalis.session import RECOMMENDED_CONF, ensure_checkpoint_dir

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "mortality_table": mortality.mortality_table,
    "mortality_strata_subtotals": mortality.mortality_strata_subtotals,
    "mortality_sorted": mortality.mortality_sorted,
    "mortality_table_all_years": mortality.mortality_table_all_years,
    "split_totals": mortality.split_totals,
    "standard_rates": mortality.standard_rates,
    "age_specific_mortality_rates": mortality.age_specific_mortality_rates,
    "age_standardised_mortality_rates": mortality.age_standardised_mortality_rates,
    "standardised_mortality_ratio": mortality.standardised_mortality_ratio,
    "mortality_report_bundle": mortality.mortality_report_bundle,
    "national_rates_known_counts": mortality.national_rates_known_counts,
    "crude_mortality_trend": mortality.crude_mortality_trend,
    "age_standardised_trend": mortality.age_standardised_trend,
    "population_projections": population.population_projections,
    "population_denominators": population.population_denominators,
    "national_standard_population": population.national_standard_population,
    "provincial_standard_population": population.provincial_standard_population,
    "department_population_clean": population.department_population_clean,
    "population_history_vital_bands": population.population_history_vital_bands,
    "population_growth": population.population_growth,
    "population_totals_check": population.population_totals_check,
    "projection_age_structure": population.projection_age_structure,
    "projection_national_consistency": population.projection_national_consistency,
    "projection_revisions": population.projection_revisions,
    "surveillance_panel": surveillance.surveillance_panel,
    "surveillance_panel_all_provinces": surveillance.surveillance_panel_all_provinces,
    "dropped_case_rows": surveillance.dropped_case_rows,
    "dengue_incidence_by_department": surveillance.dengue_incidence_by_department,
    "top_departments_by_incidence": surveillance.top_departments_by_incidence,
    "weekly_case_trend": surveillance.weekly_case_trend,
    "peak_week_by_department": surveillance.peak_week_by_department,
    "case_age_mix": surveillance.case_age_mix,
    "cases_by_event_province": surveillance.cases_by_event_province,
    "reporting_delay_distribution": surveillance.reporting_delay_distribution,
    "reporting_completeness_by_week": surveillance.reporting_completeness_by_week,
    "surveillance_report_bundle": surveillance.surveillance_report_bundle,
    "standardised_incidence_by_department": surveillance.standardised_incidence_by_department,
    "outbreak_episodes": alerts.outbreak_episodes,
    "case_nowcast": alerts.case_nowcast,
    "birth_indicators": births.birth_indicators,
    "birth_indicators_national": births.birth_indicators_national,
    "births_by_weight_band": births.births_by_weight_band,
    "crude_birth_rate": births.crude_birth_rate,
    "birth_indicators_by_department": births.birth_indicators_by_department,
    "low_birth_weight_risk_factors": births.low_birth_weight_risk_factors,
    "cause_workbook_table": offices.cause_workbook_table,
    "infant_mortality_by_province": offices.infant_mortality_by_province,
    "birth_indicators_text": births.birth_indicators_text,
    "cause_specific_rates": causes.cause_specific_rates,
    "ypll_by_age": causes.ypll_by_age,
    "ypll_index": causes.ypll_index,
    "cause_hierarchy_long": causes.cause_hierarchy_long,
    "life_expectancy_gain_by_cause": causes.life_expectancy_gain_by_cause,
    "redistributed_deaths": demography.redistributed_deaths,
    "mortality_change_decomposition": demography.mortality_change_decomposition,
    "cause_cluster_scan": demography.cause_cluster_scan,
    "mortality_forecast": demography.mortality_forecast,
    "fertility_by_province": demography.fertility_by_province,
    "transposed_cause_crosstab": causes.transposed_cause_crosstab,
    "deaths_by_cause_group_year": deaths.deaths_by_cause_group_year,
    "excess_deaths": deaths.excess_deaths,
    "covid_death_share": deaths.covid_death_share,
    "late_registration_summary": deaths.late_registration_summary,
    "province_name_variants": deaths.province_name_variants,
    "cause_code_groups": deaths.cause_code_groups,
    "cause_code_quality": deaths.cause_code_quality,
    "duplicate_rows_report": deaths.duplicate_rows_report,
    "profile_columns": deaths.profile_raw_columns,
    "deaths_ingest": ingest.deaths_ingest,
    "case_reports_ingest": ingest.case_reports_ingest,
    "birth_records_ingest": ingest.birth_records_ingest,
    "death_strata_corrected": corrections.death_strata_corrected,
    "correction_audit": corrections.correction_audit,
    "death_strata_history": corrections.death_strata_history,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vitalis", description="Run a vitalis report and write it out.")
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("output", help="where to write the report")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--partition-by", nargs="*", default=[])
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    parser.add_argument("--year", type=int, help="year of the report, where it covers a single one")
    parser.add_argument("--tables", help="folder for the tables that a report publishes besides its result")
    args = parser.parse_args(argv)

    report = REPORTS[args.report]
    options = {k: v for k, v in (("year", args.year), ("out_root", args.tables)) if v is not None}
    unknown = options.keys() - signature(report).parameters.keys()
    if unknown:
        names = {"year": "--year", "out_root": "--tables"}
        parser.error(f"{args.report} takes no {' or '.join(sorted(names[x] for x in unknown))}")

    spark = (
        SparkSession.builder.appName(f"vitalis-{args.report}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    df = report(spark, args.data_dir, **options)
    writer = df.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by)
    writer.save(args.output)


if __name__ == "__main__":
    main()
