"""The four reporting views.

Each is defined once, as a SQL template over ``{listings}``: fact rows with their dimension attributes.
Publishing a view registers the query against the star schema; calling it runs the query on a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staylens import rules
from staylens.functions.bands import assign_band_sql
from staylens.functions.rounding import round_numeric_sql
from staylens.functions.scoring import grade_attribute
from staylens.session import run_concurrently
from staylens.warehouse.catalog import Warehouse

DIMENSION_KEYS = {
    "dim_neighbourhood": "neighbourhood_id",
    "dim_property_type": "property_type_id",
    "dim_investment_grade": "grade_id",
}


@dataclass(frozen=True)
class View:
    """A reporting query and the dimension tables it depends on."""

    name: str
    statement: str
    dimensions: tuple[str, ...] = ()

    def __call__(self, listings: DataFrame) -> DataFrame:
        """Run the query on the output of ``star_join`` or ``label_listings``."""
        return listings.sparkSession.sql(self.statement, listings=listings)

    def publish(self, warehouse: Warehouse) -> None:
        """Create or replace the catalog view over the warehouse's fact table."""
        joins = (
            f" JOIN {warehouse.name(name)} USING ({DIMENSION_KEYS[name]})"
            for name in self.dimensions
        )
        from_clause = warehouse.name("fact_listings") + "".join(joins)
        warehouse.replace_view(self.name, self.statement.format(listings=from_clause))


def _rounded_mean_sql(measure: str, scale: int) -> str:
    return round_numeric_sql(f"avg({measure})", scale)


def _formatted_mean_sql(measure: str, scale: int) -> str:
    return f"replace(format_number({_rounded_mean_sql(measure, scale)}, {scale}), ',')"


_HIGH_POTENTIAL_COUNT_SQL = (
    f"count_if(investment_score >= {rules.HIGH_POTENTIAL_SCORE})"
)
_ROI_SQL = f"try_divide(estimated_monthly_revenue * {rules.MONTHS_PER_YEAR}, price * {rules.DAYS_PER_YEAR}) * 100"

vw_neighborhood_performance = View(
    "vw_neighborhood_performance",
    f"""
    SELECT neighbourhood_name,
           count(listing_id) AS total_listings,
           {_rounded_mean_sql("price", 0)} AS avg_daily_rate,
           {_rounded_mean_sql("occupancy_rate", 1)} AS avg_occupancy,
           {_rounded_mean_sql("estimated_monthly_revenue", 0)} AS avg_monthly_revenue,
           {_rounded_mean_sql("investment_score", 1)} AS avg_investment_score,
           {_HIGH_POTENTIAL_COUNT_SQL} AS high_potential
    FROM {{listings}}
    WHERE neighbourhood_name IS NOT NULL
    GROUP BY ALL
    ORDER BY avg_monthly_revenue DESC NULLS FIRST, neighbourhood_name
    """,
    dimensions=("dim_neighbourhood",),
)

# Scores have low cardinality, so the sort key includes listing_id to spread the sort across all tasks.
vw_top_investments = View(
    "vw_top_investments",
    f"""
    SELECT listing_id, name, neighbourhood_name, room_type, price, occupancy_rate, review_scores_rating,
           investment_score, grade_name, recommendation, estimated_monthly_revenue,
           {round_numeric_sql(_ROI_SQL, 1)} AS projected_roi_percent
    FROM {{listings}}
    WHERE investment_score >= {rules.TOP_INVESTMENT_SCORE}
      AND neighbourhood_name IS NOT NULL AND room_type IS NOT NULL
    ORDER BY investment_score DESC, listing_id
    """,
    dimensions=tuple(DIMENSION_KEYS),
)

vw_market_summary = View(
    "vw_market_summary",
    f"""
    SELECT explode(map(
               'Total Listings', string(count(*)),
               'Avg Price', {_formatted_mean_sql("price", 0)},
               'Avg Occupancy', concat({_formatted_mean_sql("occupancy_rate", 1)}, '%'),
               'Avg Investment Score', {_formatted_mean_sql("investment_score", 1)},
               'High Potential', string({_HIGH_POTENTIAL_COUNT_SQL})
           )) AS (metric, value)
    FROM {{listings}}
    """,
)

vw_price_segments = View(
    "vw_price_segments",
    f"""
    SELECT {assign_band_sql("price", rules.PRICE_SEGMENTS)} AS price_segment,
           count(*) AS total_listings,
           {_rounded_mean_sql("occupancy_rate", 1)} AS avg_occupancy,
           {_rounded_mean_sql("investment_score", 1)} AS avg_score,
           {_rounded_mean_sql("estimated_monthly_revenue", 0)} AS avg_revenue
    FROM {{listings}}
    GROUP BY ALL
    ORDER BY avg_revenue DESC NULLS FIRST, price_segment
    """,
)

VIEWS = (
    vw_neighborhood_performance,
    vw_top_investments,
    vw_market_summary,
    vw_price_segments,
)


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the four views in the ``analytics`` schema."""
    for table in ("fact_listings", *DIMENSION_KEYS):
        warehouse.register(table)
    run_concurrently(
        warehouse.spark, *(partial(view.publish, warehouse) for view in VIEWS)
    )


def label_listings(scored_listings: DataFrame) -> DataFrame:
    """Add the dimension attributes the views need to scored listings, without building a star schema."""
    score = col("investment_score")
    return scored_listings.withColumns(
        {
            "listing_id": col("id"),
            "neighbourhood_name": col("neighbourhood_cleansed"),
            "grade_name": grade_attribute(score, "grade_name"),
            "recommendation": grade_attribute(score, "recommendation"),
        }
    )
