"""End-to-end daily pipeline: ingest the drop folder into bronze, build silver and gold, and run the data tests."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from pumplake.plans import bronze, gold, silver
from pumplake.schema import FIELD_NAME, FIELD_ZONE
from pumplake.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Results of a daily pipeline run: each delivery's status, the data test results and the documents."""

    deliveries: DataFrame
    tests: DataFrame
    documents: DataFrame


def run(
    lake: Lake,
    drop_folder: str,
    as_of: datetime,
    time_zone: str = FIELD_ZONE,
    field_name: str = FIELD_NAME,
) -> RunReport:
    """Run the bronze, silver and gold jobs sequentially, and log any failed data tests."""
    deliveries = bronze.ingest(lake, drop_folder, field=field_name)
    silver.build(lake, as_of)
    test_results = gold.build(lake, time_zone)
    for test in test_results.filter("NOT passed").collect():
        log.warning(
            "%s.%s fails %s: %d failures",
            test.table_name,
            test.column_name,
            test.test_name,
            test.failures,
        )
    return RunReport(deliveries, test_results, lake.documents().published())
