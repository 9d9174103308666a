"""DuckDB SQL equivalent of the log produced by a complete nightly run."""

from marginbook.plans.data_tests_sql import TEST_RESULTS
from marginbook.plans.loading_sql import with_landed_file_ctes
from marginbook.plans.models_sql import MODEL_TOTALS
from marginbook.plans.monitoring_sql import MONITOR_RESULTS

NIGHTLY_LOG = with_landed_file_ctes(
    f"""
SELECT 'build' AS stage, model AS item, row_count AS figure, 'built' AS outcome FROM ({MODEL_TOTALS})
UNION ALL SELECT 'test', concat_ws('.', model, test_name, column_name), failures, status FROM ({TEST_RESULTS})
UNION ALL SELECT 'monitor', name, NULL, if(passed, 'pass', 'fail') FROM ({MONITOR_RESULTS})"""
)
