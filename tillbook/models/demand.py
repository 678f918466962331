"""Seasonal demand forecasts and price elasticity by category."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import array_of, exprs
from tillbook.functions.dates import date_literal, days_before
from tillbook.operators.facts import LINE_REVENUE, completed_lines, with_catalogue
from tillbook.shop import Shop

# Lookback windows in days. All are whole weeks, so that weekdays are weighted equally.
LEVEL_DAYS = 28
MIX_DAYS = 182
YEAR_DAYS = 364

# Units at which data and prior weigh equally. Categories shrink towards the shop, and the shop towards no effect.
WEEKDAY_PRIOR_UNITS = 20_000
SEASON_PRIOR_UNITS = 5_000


def category_forecast(shop: Shop, start: date, horizon_days: int) -> DataFrame:
    """Return forecast and actual units for `horizon_days` days from `start`, for each category with earlier sales.

    The forecast is the product of the shop's level over the last four weeks, the category's share over the last half
    year, a weekday factor, and a seasonal factor from the same time last year. It only uses data from before `start`.
    """
    if horizon_days < 1:
        raise ValueError("the forecast must cover at least one day")

    def sum_units(min_age: int, window_days: int, condition: str = "true") -> str:
        return f"double(sum(if(age >= {min_age} AND age < {min_age + window_days} AND {condition}, units, 0)))"

    history = {
        "recent": sum_units(1, LEVEL_DAYS),
        "mix": sum_units(1, MIX_DAYS),
        "year": sum_units(1, YEAR_DAYS),
        "before_step": sum_units(YEAR_DAYS + 1, LEVEL_DAYS),
        "after_step": sum_units(YEAR_DAYS + 1 - LEVEL_DAYS, LEVEL_DAYS),
        **{
            f"weekday_{day}": sum_units(1, YEAR_DAYS, f"pmod(-age, 7) = {day}")
            for day in range(7)
        },
    }
    actuals = (
        array_of(
            f"sum(if(age = {-days_ahead}, units, 0))"
            for days_ahead in range(horizon_days)
        )
        + " AS actuals"
    )
    daily_sales = (
        completed_lines(shop)
        .where("quantity > 0 AND order_date IS NOT NULL")
        .groupBy(*exprs("product_id", f"{days_before(start, 'order_date')} AS age"))
        .agg(F.expr("sum(quantity) AS units"))
    )
    # The unpartitioned window is safe here: the final aggregation leaves only one row per category.
    categories = (
        with_catalogue(daily_sales, shop)
        .groupBy("category_id", "age")
        .agg(F.expr("sum(units) AS units"))
        .groupBy("category_id")
        .agg(
            *exprs(
                "max(age) AS days_known",
                actuals,
                *(f"{total} AS {name}" for name, total in history.items()),
            )
        )
        .where("days_known > 0")
        .selectExpr(
            "*",
            "max(days_known) OVER () AS shop_days",
            *(f"sum({name}) OVER () AS shop_{name}" for name in history),
        )
    )

    level = (
        f"shop_recent / least(shop_days, {LEVEL_DAYS}) * mix / greatest(shop_mix, 1)"
    )
    shop_seasonal_factor = _smoothed_ratio(
        "shop_after_step", "shop_before_step", "1", SEASON_PRIOR_UNITS
    )
    seasonal_factor = _smoothed_ratio(
        "after_step", "before_step", shop_seasonal_factor, SEASON_PRIOR_UNITS
    )
    weekday_shares = (
        _smoothed_ratio(
            f"weekday_{day}",
            "year",
            _smoothed_ratio(f"shop_weekday_{day}", "shop_year", "1 / 7", 7),
            WEEKDAY_PRIOR_UNITS,
        )
        for day in range(7)
    )
    return categories.selectExpr(
        "category_id",
        f"{level} * if(shop_days >= {YEAR_DAYS + LEVEL_DAYS}, {seasonal_factor}, 1) AS daily_units",
        f"{array_of(weekday_shares)} AS weekday_shares",
        "posexplode(actuals) AS (ahead, actual_units)",
    ).selectExpr(
        "category_id",
        f"date_add({date_literal(start)}, ahead) AS day",
        "actual_units",
        "daily_units * 7 * weekday_shares[ahead % 7] AS forecast_units",
    )


def _smoothed_ratio(
    numerator: str, denominator: str, prior: str, prior_units: int
) -> str:
    """Build SQL for `numerator / denominator`, shrunk towards `prior` with a pseudocount of `prior_units`."""
    return (
        f"(({numerator} + {prior_units} * {prior}) / ({denominator} + {prior_units}))"
    )


def price_elasticity(shop: Shop) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(price paid / list price) for each category.

    `elasticity`, `intercept` and `r_squared` are null if the relative price is constant. `r_squared` is also null if
    the quantity is constant.
    """
    # Whole cents are exact as doubles, so equal price ratios give exactly the same x.
    log_price_ratio = (
        f"ln(double(100 * ({LINE_REVENUE})) / double(100 * (quantity * list_price)))"
    )
    aggregates = exprs(
        "count(*) AS line_count",
        "min(x) < max(x) AS price_varies",
        "min(y) < max(y) AS quantity_varies",
        "min(y) AS lowest_y",
        "avg(x) AS mean_x",
        "avg(y) AS mean_y",
        "var_pop(x) AS var_x",
        "var_pop(y) AS var_y",
        "covar_pop(x, y) AS covariance",
    )
    return (
        with_catalogue(completed_lines(shop), shop)
        .where(f"quantity > 0 AND list_price > 0 AND {LINE_REVENUE} > 0")
        .selectExpr("category_id", f"{log_price_ratio} AS x", "ln(quantity) AS y")
        .groupBy("category_id")
        .agg(*aggregates)
        .selectExpr(
            "category_id",
            "line_count",
            "if(price_varies, if(quantity_varies, try_divide(covariance, var_x), 0), NULL) AS elasticity",
            "if(quantity_varies, mean_y, lowest_y) - elasticity * mean_x AS intercept",
            "if(quantity_varies, try_divide(elasticity * covariance, var_y), NULL) AS r_squared",
        )
    )
