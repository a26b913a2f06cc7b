"""Jobs over the raw observation batch: cleaning, profiles and batch summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import clean as C
from skyfold.operators import distributions as D
from skyfold.operators import extremes as X
from skyfold.operators import profile as P
from skyfold.operators import summaries as S
from skyfold.schemas import MEASURES
from skyfold.session import configure, run_dir, shared_dir
from skyfold.sources.tables import read_table


def raw_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "observations")


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw observation batch, cleaned."""
    return C.clean_observations(raw_observations(spark, base_dir))


def cleaned_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned batch, checkpointed for jobs that read it more than once.

    Those jobs (a bound check, then the statistic, then a join back) would
    otherwise repeat the cleaning and its deduplication shuffle on every
    pass; the checkpoint writes the cleaned rows once to the shared
    checkpoint folder and every pass reads them from there.
    """
    shared_dir(spark)
    return cleaned(spark, base_dir).checkpoint(eager=True)


def clean_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned observations: complete, typed, labelled and free of repeated records."""
    return cleaned(spark, base_dir)


def coerce_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row with its eight measures as numbers, unreadable values null."""
    return C.coerce_measures(raw_observations(spark, base_dir)).select("obs_id", *MEASURES)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per raw column before and after dropping incomplete rows."""
    return P.null_counts(raw_observations(spark, base_dir))


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and non-missing count of every raw column."""
    return P.schema_profile(raw_observations(spark, base_dir))


def describe_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every raw column before cleaning, exact quartiles."""
    return P.describe_all(raw_observations(spark, base_dir))


def describe_all_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every raw column with approximate quartiles and distinct counts."""
    return P.describe_all(raw_observations(spark, base_dir), approx=True)


def describe_humidity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptive statistics of cleaned humidity."""
    return P.describe_column(cleaned_once(spark, base_dir), "humidity")


def city_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows per city, most frequent first."""
    return P.value_counts(cleaned(spark, base_dir), "city")


def temp_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows per temperature band, most frequent first."""
    return P.value_counts(cleaned(spark, base_dir), "temp_band")


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated records just before deduplication."""
    return P.duplicate_count(C.parsed_observations(raw_observations(spark, base_dir)))


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows kept and removed by each cleaning stage."""
    return P.cleaning_audit(raw_observations(spark, base_dir))


def city_weather_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature and humidity statistics per city over the cleaned batch."""
    return S.city_summary(cleaned(spark, base_dir))


def wind_pressure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean wind speed and pressure per city over the cleaned batch."""
    return S.wind_pressure_summary(cleaned(spark, base_dir))


def group_mean_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per city and measure with a 95% normal-theory interval."""
    return S.group_mean_ci(cleaned(spark, base_dir))


def group_mean_bootstrap_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per city and measure with a 95% percentile-bootstrap interval (1,000 resamples)."""
    return D.group_mean_bootstrap_ci(cleaned_once(spark, base_dir))


def observation_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned rows with the highest and lowest temperature and the highest humidity."""
    specs = [("max_temp", "temp", "max"), ("min_temp", "temp", "min"), ("max_humidity", "humidity", "max")]
    cols = ["obs_id", "city", "temp", "humidity", "pressure", "wind_speed", "description",
            "observed_at", "weekday", "temp_band"]
    return X.extremes(cleaned(spark, base_dir), specs, cols, [F.col("obs_id")])


def wind_pressure_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned rows with the strongest wind and the highest pressure."""
    specs = [("max_wind", "wind_speed", "max"), ("max_pressure", "pressure", "max")]
    cols = ["obs_id", "city", "wind_speed", "pressure", "observed_at"]
    return X.extremes(cleaned(spark, base_dir), specs, cols, [F.col("obs_id")])


def temperature_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned temperatures in five equal-width bins."""
    return D.histogram(cleaned_once(spark, base_dir), "temp", 5)


def temperature_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density of cleaned temperatures on 200 points, in histogram counts."""
    return D.density_curve(cleaned_once(spark, base_dir), "temp", 200, 5)


def band_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of temperature per band, coldest band first."""
    return D.box_stats(cleaned(spark, base_dir)).orderBy("band_order")


def band_box_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows outside their band's whiskers."""
    return D.box_outliers(cleaned_once(spark, base_dir))


def scatter_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature-humidity points per city with repeat counts."""
    return D.scatter_points(cleaned(spark, base_dir))


def weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows, mean temperature and humidity per UTC weekday, Monday first."""
    return S.weekday_profile(cleaned(spark, base_dir))


def implausible_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures that cannot be real weather, written to a quarantine table and returned from it."""
    flagged = C.implausible_measures(cleaned(spark, base_dir))
    path = run_dir(spark, "implausible_measures")
    flagged.write.parquet(path)
    return spark.read.schema(flagged.schema).parquet(path)
