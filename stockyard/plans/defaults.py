"""Default run parameters of the jobs."""

from ..functions.clock import DEFAULT_AS_OF

AS_OF = DEFAULT_AS_OF
INDEX_ID = 1
INDEX_NAME = "NSE"
BASE_URL = "https://fundamentals.example"
PROTOCOL = "http"
FACT_YEAR = 2026
