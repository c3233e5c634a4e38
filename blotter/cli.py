"""Run one job from the command line, e.g. with spark-submit:

    spark-submit blotter/cli.py day_part_share --base hdfs:///data/crime --output hdfs:///out/q1
    spark-submit blotter/cli.py day_part_share_csv --input hdfs:///raw/crimes.csv
    spark-submit blotter/cli.py source_files_load --input hdfs:///raw --save hdfs:///data/crime

Table jobs read the Parquet tables under ``--base``; file jobs read the raw file or folder
named by ``--input``. Jobs that store tables or files of their own put them under ``--save``. Results are written to a new folder ``--output`` (Parquet, or CSV
with ``--format csv``; an existing folder is refused) or, without it, the first rows are
shown.
"""

from __future__ import annotations

import argparse
import os
import sys
from functools import partial

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from blotter.plans import (
    addresses, calendar, codes, day_parts, employees, forecast, hotspots, income, late_reports, methods, model, near_repeats,
    outcomes, places, profiles, records, series, stations, totals,
)
from blotter.session import build_session
from blotter.sources.files import write_csv, write_parquet
from blotter.sources.published import load_published_folder

TABLE_JOBS = {
    "day_part_share": day_parts.day_part_share,
    "day_part_share_udf": day_parts.day_part_share_udf,
    "day_part_share_pairs": day_parts.day_part_share_pairs,
    "day_part_label_rows": day_parts.day_part_label_rows,
    "day_part_share_by_premise": day_parts.day_part_share_by_premise,
    "day_part_share_by_area": day_parts.day_part_share_by_area,
    "day_part_share_by_year": day_parts.day_part_share_by_year,
    "hourly_crime_profile": day_parts.hourly_crime_profile,
    "monthly_crime_counts": calendar.monthly_crime_counts,
    "top_months_per_year": calendar.top_months_per_year,
    "top_months_per_year_sql": calendar.top_months_per_year_sql,
    "top_months_per_area_year": calendar.top_months_per_area_year,
    "top_crime_types_per_year": calendar.top_crime_types_per_year,
    "area_rank_per_month": calendar.area_rank_per_month,
    "monthly_counts_by_crime_type": calendar.monthly_counts_by_crime_type,
    "yearly_counts_by_area": calendar.yearly_counts_by_area,
    "arrest_rate_by_area_year": calendar.arrest_rate_by_area_year,
    "report_delay_by_year": calendar.report_delay_by_year,
    "report_delay_quantiles": calendar.report_delay_quantiles,
    "approx_distinct_reports_per_year": calendar.approx_distinct_reports_per_year,
    "crime_counts_by_type": profiles.crime_counts_by_type,
    "weapon_share_by_crime_type": profiles.weapon_share_by_crime_type,
    "victim_sex_share_by_crime_type": profiles.victim_sex_share_by_crime_type,
    "crime_counts_by_reporting_district": profiles.crime_counts_by_reporting_district,
    "victim_age_summary_by_area": profiles.victim_age_summary_by_area,
    "distinct_crime_types_per_area": profiles.distinct_crime_types_per_area,
    "approx_distinct_locations_per_area": profiles.approx_distinct_locations_per_area,
    "approx_median_victim_age_by_crime_type": profiles.approx_median_victim_age_by_crime_type,
    "mocode_frequency": profiles.mocode_frequency,
    "top_crime_locations": profiles.top_crime_locations,
    "top_premises_per_area": profiles.top_premises_per_area,
    "per_capita_income_by_zip": income.per_capita_income_by_zip,
    "per_capita_income_by_zip_broadcast": income.per_capita_income_by_zip_broadcast,
    "per_capita_income_by_zip_sort_merge": income.per_capita_income_by_zip_sort_merge,
    "per_capita_income_by_zip_shuffle_hash": income.per_capita_income_by_zip_shuffle_hash,
    "per_capita_income_by_zip_nested_loop": income.per_capita_income_by_zip_nested_loop,
    "per_capita_income_by_zip_lookup": income.per_capita_income_by_zip_lookup,
    "per_capita_income_top10": income.per_capita_income_top10,
    "income_text_parse": income.income_text_parse,
    "income_lookup_by_zip": income.income_lookup_by_zip,
    "population_by_zip": income.population_by_zip,
    "population_by_community": income.population_by_community,
    "census_blocks_quality_report": income.census_blocks_quality_report,
    "crime_points_projected": stations.crime_points_projected,
    "crime_station_distances": stations.crime_station_distances,
    "nearest_station_per_crime": stations.nearest_station_per_crime,
    "nearest_station_summary": stations.nearest_station_summary,
    "nearest_station_by_crime_type": stations.nearest_station_by_crime_type,
    "station_area_mismatch": stations.station_area_mismatch,
    "approx_distance_quantiles_per_station": stations.approx_distance_quantiles_per_station,
    "crime_hotspot_kmeans": stations.crime_hotspot_kmeans,
    "top_paid_per_department": employees.top_paid_per_department,
    "department_salary_summary": employees.department_salary_summary,
    "salary_rank_within_department": employees.salary_rank_within_department,
    "crime_reports_distinct": records.crime_reports_distinct,
    "crime_reports_latest_version": records.crime_reports_latest_version,
    "crime_reports_upsert": records.crime_reports_upsert,
    "repeated_report_numbers": records.repeated_report_numbers,
    "report_status_history": records.report_status_history,
    "crime_quality_report": records.crime_quality_report,
    "crime_rate_by_zip": places.crime_rate_by_zip,
    "new_station_sites": places.new_station_sites,
    "crime_series": series.crime_series,
    "overlapping_series": series.overlapping_series,
    "significant_hotspots": hotspots.significant_hotspots,
    "similar_crime_types": methods.similar_crime_types,
    "near_repeat_risk": near_repeats.near_repeat_risk,
    "late_report_correction": late_reports.late_report_correction,
    "crime_code_tables": codes.crime_code_tables,
    "address_variants": addresses.address_variants,
    "distinct_addresses_between": addresses.distinct_addresses_between,
    "arrest_rate_after_days": outcomes.arrest_rate_after_days,
    "crime_totals_with_subtotals": totals.crime_totals_with_subtotals,
    "unusual_crime_days": totals.unusual_crime_days,
    "monthly_crime_forecast": forecast.monthly_crime_forecast,
    "arrest_outcome_model": model.arrest_outcome_model,
}

# Table jobs that also store files.
SAVING_JOBS = {
    "lowest_paid_employees": employees.lowest_paid_employees,
    "crime_reports_typed": records.crime_reports_typed,
    "combine_crime_extracts": records.combine_crime_extracts,
}

FILE_JOBS = {
    "day_part_share_csv": day_parts.day_part_share_from_csv,
    "day_part_share_csv_udf": partial(day_parts.day_part_share_from_csv, variant="udf"),
    "day_part_share_csv_pairs": partial(day_parts.day_part_share_from_csv, variant="pairs"),
    "census_blocks_flatten": income.flatten_census_geojson,
    "employees_typed_load": employees.load_employees_csv,
}

# From a folder of published CSV files to a folder of tables.
LOADING_JOBS = {"source_files_load": load_published_folder}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one blotter job.")
    parser.add_argument("job", choices=sorted({**TABLE_JOBS, **SAVING_JOBS, **FILE_JOBS, **LOADING_JOBS}))
    parser.add_argument("--base", help="folder holding the <table>.parquet tables")
    parser.add_argument("--input", help="raw file or folder for CSV/GeoJSON jobs")
    parser.add_argument("--save", help="folder for the tables or files that the job itself stores")
    parser.add_argument("--output", help="where to write the result; shown when absent")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", help="Spark master when not given by spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    needed = ["input"] if args.job in {**FILE_JOBS, **LOADING_JOBS} else ["base"]
    needed += ["save"] if args.job in {**SAVING_JOBS, **LOADING_JOBS} else []
    for name in needed:
        if not getattr(args, name):
            parser.error(f"{args.job} needs --{name}")
    job = {**TABLE_JOBS, **SAVING_JOBS, **FILE_JOBS, **LOADING_JOBS}[args.job]
    result = job(build_session(f"blotter-{args.job}", master=args.master), *[getattr(args, name) for name in needed])
    if args.output:
        # A new folder only: an existing output is refused rather than replaced.
        (write_csv if args.format == "csv" else write_parquet)(result, args.output, mode="errorifexists")
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
