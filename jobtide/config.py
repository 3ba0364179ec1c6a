"""Default configuration for the search grid, pagination and skill tagging."""

from dataclasses import dataclass

CURRENCY = "INR"

# The default search grid, in fetch order. Earlier searches take precedence for duplicate postings.
TITLES = ("data analyst", "business analyst")
CITIES = ("Delhi", "Bangalore", "Mumbai", "Hyderabad", "Pune")

# The default skill dictionary, mapping display names to case-insensitive regex patterns.
SKILLS = {
    "SQL": r"\bSQL\b",
    "Python": r"\bPython\b",
    "Power BI": r"\bPower\s*BI\b",
    "Tableau": r"\bTableau\b",
    "Excel": r"\b(?:MS\s*)?Excel\b|\bMicrosoft\s*Excel\b",
    "R": r"\bR\b(?=\s+(?:programming|language|studio|package|script)|\s*,|\s*and\b)",
    "AWS": r"\bAWS\b|\bAmazon\s*Web\s*Services\b",
    "Azure": r"\bAzure\b|\bMicrosoft\s*Azure\b",
    "GCP": r"\bGCP\b|\bGoogle\s*Cloud\b",
    "Spark": r"\bApache\s*Spark\b|\bSpark\b",
    "dbt": r"\bdbt\b|\bData\s*Build\s*Tool\b",
    "Looker": r"\bLooker\b",
    "Airflow": r"\bApache\s*Airflow\b|\bAirflow\b",
    "Pandas": r"\bPandas\b",
    "NumPy": r"\bNumPy\b",
    "Scikit-learn": r"\bscikit[\-\s]learn\b|\bsklearn\b",
    "TensorFlow": r"\bTensorFlow\b",
    "Hadoop": r"\bHadoop\b",
    "Kafka": r"\bApache\s*Kafka\b|\bKafka\b",
    "BigQuery": r"\bBig\s*Query\b",
    "Redshift": r"\bRedshift\b|\bAmazon\s*Redshift\b",
    "Snowflake": r"\bSnowflake\b",
    "Git": r"\bGit\b",
    "GitHub": r"\bGitHub\b",
    "Linux": r"\bLinux\b|\bUnix\b",
    "Statistics": r"\bStatistics\b|\bStatistical\s*Analysis\b",
    "Machine Learning": r"\bMachine\s*Learning\b|\bML\b",
    "ETL": r"\bETL\b|\bExtract[\s,]+Transform[\s,]+Load\b",
    "SAP": r"\bSAP\b",
    "VBA": r"\bVBA\b|\bVisual\s*Basic\s*for\s*Applications\b",
}


@dataclass(frozen=True)
class PaginationConfig:
    """The search service's page size and the page limit per search."""

    page_size: int = 50
    max_pages: int = 2

    def __post_init__(self) -> None:
        if self.page_size < 1 or self.max_pages < 1:
            raise ValueError("page_size and max_pages must be at least 1")

    @property
    def max_results(self) -> int:
        """The maximum number of results a single search can fetch."""
        return self.page_size * self.max_pages
