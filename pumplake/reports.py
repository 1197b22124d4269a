"""Registry of all jobs and reports that can run on a snapshot, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pumplake.analytics import queries as analytics
from pumplake.audits import queries as audits
from pumplake.models import queries as models
from pumplake.plans import queries as plans
from pumplake.streaming import queries as streaming

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, audits, analytics, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    if not name.startswith("_")
}
