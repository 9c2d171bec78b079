"""Every job that has reference SQL returns the same rows as that SQL, on the small scale and on
the odd tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from granary.plans import (documents, handover, loads, maintenance, modelling, preparation, profiling, reports, sales, text,
                           timeseries, warehouse)
from tests.conftest import assert_same_rows, data_root, duck_for

# (module, job function, reference SQL constant)
PAIRS = [
    (loads, "warehouse_full_load", "WAREHOUSE_FULL_LOAD_SQL"),
    (loads, "published_table_lifecycle", "PUBLISHED_TABLE_LIFECYCLE_SQL"),
    (handover, "feature_file_handover", "FEATURE_FILE_HANDOVER_SQL"),
    (handover, "order_history_pages", "ORDER_HISTORY_PAGES_SQL"),
    (sales, "sales_reports", "SALES_REPORTS_SQL"),
    (reports, "category_sales_by_month", "CATEGORY_SALES_BY_MONTH_SQL"),
    (reports, "top_priced_products", "TOP_PRICED_PRODUCTS_SQL"),
    (reports, "product_listings", "PRODUCT_LISTINGS_SQL"),
    (reports, "inventory_summary", "INVENTORY_SUMMARY_SQL"),
    (reports, "purchases_by_supplier", "PURCHASES_BY_SUPPLIER_SQL"),
    (reports, "price_extremes", "PRICE_EXTREMES_SQL"),
    (reports, "above_average_products", "ABOVE_AVERAGE_PRODUCTS_SQL"),
    (reports, "category_stock_status", "CATEGORY_STOCK_STATUS_SQL"),
    (reports, "product_supplier_list", "PRODUCT_SUPPLIER_LIST_SQL"),
    (reports, "customer_order_counts", "CUSTOMER_ORDER_COUNTS_SQL"),
    (reports, "orphan_customer_orders", "ORPHAN_CUSTOMER_ORDERS_SQL"),
    (reports, "sales_by_customer", "SALES_BY_CUSTOMER_SQL"),
    (reports, "shipping_by_shipper", "SHIPPING_BY_SHIPPER_SQL"),
    (reports, "customer_monthly_line_counts", "CUSTOMER_MONTHLY_LINE_COUNTS_SQL"),
    (reports, "best_customers", "BEST_CUSTOMERS_SQL"),
    (reports, "latest_orders_per_customer", "LATEST_ORDERS_PER_CUSTOMER_SQL"),
    (reports, "latest_order_per_customer", "LATEST_ORDER_PER_CUSTOMER_SQL"),
    (reports, "top_products_by_revenue", "TOP_PRODUCTS_BY_REVENUE_SQL"),
    (reports, "city_set_operations", "CITY_SET_OPERATIONS_SQL"),
    (reports, "daily_order_spine", "DAILY_ORDER_SPINE_SQL"),
    (reports, "order_constraint_violations", "ORDER_CONSTRAINT_VIOLATIONS_SQL"),
    (reports, "negative_quantity_filter", "NEGATIVE_QUANTITY_FILTER_SQL"),
    (reports, "order_batch_export", "ORDER_BATCH_EXPORT_SQL"),
    (reports, "changed_customers_since", "CHANGED_CUSTOMERS_SINCE_SQL"),
    (reports, "latest_customer_changes", "LATEST_CUSTOMER_CHANGES_SQL"),
    (warehouse, "product_dimension", "PRODUCT_DIMENSION_SQL"),
    (warehouse, "customer_dimension", "CUSTOMER_DIMENSION_SQL"),
    (warehouse, "employee_dimension", "EMPLOYEE_DIMENSION_SQL"),
    (warehouse, "date_dimension_for_orders", "DATE_DIMENSION_SQL"),
    (warehouse, "order_fact", "ORDER_FACT_SQL"),
    (warehouse, "inventory_fact", "INVENTORY_FACT_SQL"),
    (warehouse, "purchase_fact", "PURCHASE_FACT_SQL"),
    (warehouse, "purchase_inventory_link", "PURCHASE_INVENTORY_LINK_SQL"),
    (warehouse, "order_date_key_integration", "ORDER_DATE_KEY_INTEGRATION_SQL"),
    (maintenance, "customer_merge", "CUSTOMER_MERGE_SQL"),
    (maintenance, "customer_upsert_non_null", "CUSTOMER_UPSERT_NON_NULL_SQL"),
    (maintenance, "customer_merge_audit", "CUSTOMER_MERGE_AUDIT_SQL"),
    (maintenance, "customer_insert_or_update", "CUSTOMER_INSERT_OR_UPDATE_SQL"),
    (maintenance, "customer_dimension_merge", "CUSTOMER_DIMENSION_MERGE_SQL"),
    (maintenance, "customer_record_update", "CUSTOMER_RECORD_UPDATE_SQL"),
    (maintenance, "zero_stock_moves_delete", "ZERO_STOCK_MOVES_DELETE_SQL"),
    (maintenance, "duplicate_readings", "DUPLICATE_READINGS_SQL"),
    (maintenance, "drop_sparse_columns", "DROP_SPARSE_COLUMNS_SQL"),
    (maintenance, "catalog_describe", "CATALOG_DESCRIBE_SQL"),
    (profiling, "column_cardinality", "COLUMN_CARDINALITY_SQL"),
    (profiling, "missingness_profile", "MISSINGNESS_PROFILE_SQL"),
    (profiling, "numeric_summary", "NUMERIC_SUMMARY_SQL"),
    (profiling, "fare_histogram", "FARE_HISTOGRAM_SQL"),
    (profiling, "box_stats", "BOX_STATS_SQL"),
    (profiling, "frequency_table", "FREQUENCY_TABLE_SQL"),
    (profiling, "class_survival_crosstab", "CLASS_SURVIVAL_CROSSTAB_SQL"),
    (profiling, "correlation_matrix", "CORRELATION_MATRIX_SQL"),
    (profiling, "target_rate_by_category", "TARGET_RATE_BY_CATEGORY_SQL"),
    (profiling, "fare_density", "FARE_DENSITY_SQL"),
    (preparation, "complete_passengers", "COMPLETE_PASSENGERS_SQL"),
    (preparation, "passenger_imputations", "PASSENGER_IMPUTATIONS_SQL"),
    (preparation, "missing_indicators", "MISSING_INDICATORS_SQL"),
    (preparation, "passenger_preparation", "PASSENGER_PREPARATION_SQL"),
    (preparation, "fare_outlier_trim", "FARE_OUTLIER_TRIM_SQL"),
    (preparation, "fare_clamps", "FARE_CLAMPS_SQL"),
    (preparation, "fare_scalings", "FARE_SCALINGS_SQL"),
    (preparation, "row_unit_norms", "ROW_UNIT_NORMS_SQL"),
    (preparation, "fare_power_transforms", "FARE_POWER_TRANSFORMS_SQL"),
    (preparation, "rare_label_grouping", "RARE_LABEL_GROUPING_SQL"),
    (preparation, "one_hot_embarked", "ONE_HOT_EMBARKED_SQL"),
    (preparation, "one_hot_top_cabins", "ONE_HOT_TOP_CABINS_SQL"),
    (preparation, "ordinal_encode", "ORDINAL_ENCODE_SQL"),
    (preparation, "count_frequency_encode", "COUNT_FREQUENCY_ENCODE_SQL"),
    (preparation, "target_encodings", "TARGET_ENCODINGS_SQL"),
    (preparation, "fare_bins", "FARE_BINS_SQL"),
    (preparation, "age_group_bins", "AGE_GROUP_BINS_SQL"),
    (modelling, "row_statistics", "ROW_STATISTICS_SQL"),
    (modelling, "relative_features", "RELATIVE_FEATURES_SQL"),
    (modelling, "polynomial_features", "POLYNOMIAL_FEATURES_SQL"),
    (text, "text_stats", "TEXT_STATS_SQL"),
    (text, "clean_text", "CLEAN_TEXT_SQL"),
    (text, "remove_stopwords", "REMOVE_STOPWORDS_SQL"),
    (text, "bag_of_words", "BAG_OF_WORDS_SQL"),
    (text, "tf_idf", "TF_IDF_SQL"),
    (text, "top_terms", "TOP_TERMS_SQL"),
    (text, "text_stats_by_label", "TEXT_STATS_BY_LABEL_SQL"),
    (documents, "basket_find", "BASKET_FIND_SQL"),
    (documents, "baskets_with_tag", "BASKETS_WITH_TAG_SQL"),
    (documents, "basket_items_unwound", "BASKET_ITEMS_UNWOUND_SQL"),
    (documents, "store_basket_revenue", "STORE_BASKET_REVENUE_SQL"),
    (documents, "top_items_by_tag", "TOP_ITEMS_BY_TAG_SQL"),
    (documents, "nested_basket_export", "NESTED_BASKET_EXPORT_SQL"),
    (documents, "event_props_flatten", "EVENT_PROPS_FLATTEN_SQL"),
    (timeseries, "order_date_parts", "ORDER_DATE_PARTS_SQL"),
    (timeseries, "order_elapsed_times", "ORDER_ELAPSED_TIMES_SQL"),
    (timeseries, "reading_time_zones", "READING_TIME_ZONES_SQL"),
]

FOLDERS = ["sf0.001", "odd"]

_duck = {}


def _con(folder):
    if folder not in _duck:
        _duck[folder] = duck_for(folder)
    return _duck[folder]


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("module,job,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_reference_sql(spark, module, job, sql, folder_name):
    folder = os.path.join(data_root(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    got = getattr(module, job)(spark, folder).collect()
    want = _con(folder).execute(getattr(module, sql)).fetchall()
    assert_same_rows(got, want)
