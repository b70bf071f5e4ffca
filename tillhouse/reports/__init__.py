"""Decision-support reports.

A report is a function `(spark, source, **parameters) -> DataFrame`; `source` is a directory of
Parquet tables or any other `Tables`. Unless documented otherwise, a report includes duplicate fact
rows, drops facts with unmatched foreign keys, keeps null grouping keys, and compares amounts
exactly. Reports with a `limit` return the top N rows; all others return every row, unordered.

`sql/` holds a DuckDB reference query for each report with default parameters, used by the tests.
"""

from tillhouse.reports import (
    assortment,
    brands,
    channels,
    customers,
    demographics,
    deviations,
    geography,
    hierarchies,
    outlets,
    pricing,
    rebuys,
    returns,
    segments,
    shipping,
    stock,
    tickets,
    traffic,
    weekdays,
)

# Report registry, keyed by the short code used to select a report and name its output.
REPORTS = {
    "q01": returns.store_return_fee_outliers,
    "q02": weekdays.weekday_sales_year_ratio,
    "q03": brands.manufacturer_brand_revenue,
    "q04": customers.catalog_growth_customers,
    "q05": outlets.outlet_profit_rollup,
    "q06": geography.premium_item_states,
    "q07": pricing.store_promo_item_means,
    "q08": geography.preferred_zip_store_profit,
    "q09": pricing.quantity_bucket_means,
    "q10": demographics.multichannel_county_demographics,
    "q11": customers.web_growth_customers,
    "q12": assortment.web_class_revenue_share,
    "q13": segments.banded_store_means,
    "q14a": channels.cross_channel_brand_rollup,
    "q14b": channels.cross_channel_brand_weeks,
    "q15": geography.catalog_sales_by_zip,
    "q16": shipping.catalog_split_orders_kept,
    "q17": rebuys.rebuy_quantity_statistics,
    "q18": demographics.catalog_geography_rollup,
    "q19": brands.out_of_zip_top_brands,
    "q20": assortment.catalog_class_revenue_share,
    "q21": stock.stock_before_after,
    "q22": stock.lowest_stock_rollup,
    "q23a": customers.best_customer_frequent_total,
    "q23b": customers.best_customer_frequent_names,
    "q24": returns.local_returns_by_color,
    "q25": rebuys.rebuy_profit,
    "q26": pricing.catalog_promo_item_means,
    "q27": pricing.store_item_state_rollup,
    "q28": pricing.list_price_buckets,
    "q29": rebuys.rebuy_quantities,
    "q30": returns.web_return_outliers,
    "q31": geography.county_web_growth,
    "q32": pricing.catalog_excess_discount,
    "q33": assortment.weakest_book_makers,
    "q34": tickets.large_basket_customers,
    "q35": demographics.multichannel_dependents,
    "q36": hierarchies.gross_margin_hierarchy,
    "q37": stock.stocked_catalog_items,
    "q38": channels.all_channel_customer_days,
    "q39": stock.volatile_stock,
    "q40": pricing.net_sales_before_after,
    "q41": assortment.styled_maker_products,
    "q42": brands.manager_top_categories,
    "q43": weekdays.store_weekday_sales,
    "q44": assortment.best_and_worst_items,
    "q45": geography.web_sales_by_zip,
    "q46": tickets.weekend_away_tickets,
    "q47": deviations.store_brand_month_dips,
    "q48": segments.banded_store_quantity,
    "q49": returns.return_ratio_ranks,
    "q50": returns.days_to_return,
    "q51": channels.web_overtakes_store,
    "q52": brands.manager_top_brands,
    "q53": deviations.maker_quarter_deviation,
    "q54": customers.follow_up_revenue_segments,
    "q55": brands.manager_brand_ranking,
    "q56": assortment.weakest_color_items,
    "q57": deviations.call_center_brand_month_dips,
    "q58": channels.evenly_selling_items,
    "q59": weekdays.store_weekday_year_ratio,
    "q60": assortment.category_item_revenue,
    "q61": pricing.promotional_share,
    "q62": shipping.web_shipping_delays,
    "q63": deviations.manager_month_deviation,
    "q64": rebuys.repeat_return_cross_sales,
    "q65": assortment.slow_store_items,
    "q66": shipping.warehouse_month_pivot,
    "q67": hierarchies.top_sales_per_category,
    "q68": tickets.month_start_away_tickets,
    "q69": demographics.store_only_demographics,
    "q70": hierarchies.state_profit_hierarchy,
    "q71": traffic.meal_time_brand_revenue,
    "q72": stock.short_stock_orders,
    "q73": tickets.small_basket_customers,
    "q74": customers.web_peak_growth_customers,
    "q75": brands.declining_brands,
    "q76": channels.sales_missing_keys,
    "q77": outlets.outlet_key_profit_rollup,
    "q78": channels.store_loyalty_ratio,
    "q79": tickets.monday_tickets,
    "q80": outlets.promoted_profit_rollup,
    "q81": returns.catalog_return_outliers,
    "q82": stock.stocked_store_items,
    "q83": returns.returned_in_all_channels,
    "q84": customers.income_band_customers,
    "q85": segments.web_return_reasons,
    "q86": hierarchies.web_payment_hierarchy,
    "q87": channels.store_only_customer_days,
    "q88": traffic.half_hour_traffic,
    "q89": deviations.class_month_dips,
    "q90": traffic.web_morning_afternoon_ratio,
    "q91": returns.call_center_return_loss,
    "q92": pricing.web_excess_discount,
    "q93": returns.net_sales_after_reason,
    "q94": shipping.web_split_orders_kept,
    "q95": shipping.web_split_orders_returned,
    "q96": traffic.half_hour_count,
    "q97": channels.store_catalog_overlap,
    "q98": assortment.store_class_revenue_share,
    "q99": shipping.catalog_shipping_delays,
}
