"""Monthly report queries over all loaded usage in a data directory.

Each function writes its report under ``out_dir`` and returns its rows. It reads the billed table
from ``billed_dir`` if provided, and otherwise runs only the billing stages that the report needs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.months import is_late
from meterbook.operators.crowding import fits_one_task, is_large
from meterbook.plans import stages
from meterbook.plans.billing import load_or_compute_lines, get_or_create_billed_table
from meterbook.plans.rulebook import Rulebook
from meterbook.policy import DEFAULT_POLICY, Policy
from meterbook.reports import catalog
from meterbook.reports.catalog import Report
from meterbook.storage.scratch import materialize, output_folder, scratch_scope

# Archive simulation: publish timestamps (without and with late usage) and the as-of fetch time.
SIMULATED_TIMESTAMPS = ("20260101T140000Z", "20260301T140000Z")
SIMULATED_FETCH_TIMESTAMP = "20260201T000000Z"
