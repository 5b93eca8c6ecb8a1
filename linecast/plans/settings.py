"""Default dates and model settings of the forecasting jobs.

Jobs take these as keyword defaults, so a scheduled run passes its own
``as_of`` and periods instead of editing code.
"""

from linecast.operators.treeboost import BoostParams

# Daily and hourly forecasts: train before AS_OF, forecast AS_OF..HORIZON_END
# ("one week" spans eight calendar days).
AS_OF = "2018-10-01"
HORIZON_END = "2018-10-08"
# Saved daily models know the loads before this day.
MODEL_AS_OF = "2018-07-01"
# Outlier detection looks at history up to and including this day.
HISTORY_END = "2018-09-30"
HISTORY_START = "2015-01-01"
# First and last monthly run of the daily forecast's backtest.
FIRST_RUN, LAST_RUN = "2015-02-01", "2018-09-01"
# The gain from refreshed outlier lists is measured on cells from this day on.
OUTLIER_TEST_START = "2018-09-01"
# Tier and item models train on this period and forecast the next month.
TRAIN_START, TRAIN_END = "2017-01-01", "2018-06-30"
MONTH_START, MONTH_END = "2018-07-01", "2018-07-31"
# Ensemble bands summarise published forecasts of this period.
BAND_START, BAND_END = "2018-01-01", "2018-09-30"
# Span of the stored working-day calendar.
CALENDAR_START, CALENDAR_END = "2014-01-01", "2019-12-31"

DAILY_SEED = 22
HOURLY_SEED = 222
BACKTEST_SEED = 221
ITEM_SEED = 22
ENSEMBLE_SEEDS = list(range(1, 13))
CV_FOLDS = 5

DAILY_PARAMS = BoostParams(objective="squared", eta=0.1, max_depth=5, max_rounds=100_000, patience=100)
HOURLY_PARAMS = BoostParams(objective="squared", eta=0.1, max_depth=7, max_rounds=100_000, patience=100)
BACKTEST_PARAMS = BoostParams(objective="squared", eta=0.1, max_depth=7, max_rounds=100_000, patience=100)
TIER_PARAMS = BoostParams(objective="squared", eta=0.1, max_depth=8, max_rounds=1_000, patience=100)
ITEM_PARAMS = BoostParams(objective="logistic", eta=0.001, max_depth=5, max_rounds=100_000, patience=100)
TUNING_PARAMS = BoostParams(objective="squared", eta=0.1, max_depth=3, max_rounds=1_000, patience=None)
# Rounds of the pooled models, each a distributed pass per tree level.
POOLED_DAILY_ROUNDS, POOLED_ITEM_ROUNDS, POOLED_STEP = 60, 30, 0.1
