"""Default settings of a water-quality data pull.

Every operator takes these as keyword arguments; the values here are the
defaults of the monitoring project the library was built for.
"""

from __future__ import annotations

# Parameter groups whose characteristic names are requested (ammonia is configured but not chosen).
SELECTED_PARAMETERS = (
    "temperature",
    "conductivity",
    "salinity",
    "DO",
    "pH",
    "nitrate",
    "nitrogen",
    "phosphorus",
    "total dissolved solids",
    "density",
    "specific gravity",
)

# Request filter: sample media (both spellings), site types and inclusive start-date bounds.
SAMPLE_MEDIA = ("Water", "water")
SITE_TYPES = ("Stream", "Lake, Reservoir, Impoundment", "Well")
START_DATE = "2000-01-01"
END_DATE = "2022-11-27"
MIN_RESULTS = 1

# Result-comment phrases that mark a result as missing (matched ignoring case).
MISSING_COMMENT_PATTERNS = (
    "analysis lost",
    "not analyzed",
    "not recorded",
    "not collected",
    "no measurement taken",
)
# Detection-condition phrase that marks a result as missing (matched ignoring case).
MISSING_CONDITION_PATTERN = "not reported"

# Columns whose equal values make two results duplicates of one measurement.
DUPLICATE_KEY = ("org_id", "site_id", "start_date", "start_time", "characteristic", "fraction")

# Blank markers that the portal delivers in place of a missing text value.
BLANK_MARKERS = ("", " ", "<Blank>")

# Download batch limits per grid cell and characteristic.
MAX_SITES = 500
MAX_RESULTS = 250_000

# Global grid cell size in degrees (width, height).
GRID_CELL = (2.0, 2.0)

# Padding of a batch's bounding box, in degrees.
BBOX_PAD_DEG = 0.005

# Distance to a stream line or lake that counts as "along" it, in metres.
WATERBODY_DISTANCE_M = 250.0

# Mean Earth radius used for all spherical distances, in metres.
EARTH_RADIUS_M = 6_371_010.0

# Observation-count classes of the coverage report: upper bounds and labels.
OBSERVATION_CLASS_BREAKS = (10, 100, 1000)
OBSERVATION_CLASS_LABELS = ("<10", "10-100", "100-1,000", ">1,000")

# Sites with exactly this many inventory rows are examined by rich_site_characteristics.
RICH_SITE_ROWS = 13

# Number of sites in the top-sites report.
TOP_SITES = 6

# Waterbody categories of a site, in order of precedence.
CATEGORY_STREAM = "along SO 3+"
CATEGORY_LAKE = "along saline lake"
CATEGORY_NEITHER = "Not along SO 3+ or saline lake"
