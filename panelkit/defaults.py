"""Default parameters of the analyses.

The analyses were written around one focus country and the G7 cohort with
fixed thresholds; here they are parameters whose defaults keep those values.
"""

# Focus country of the single-location analyses.
FOCUS_ENTITY = "Canada"

# The G7 cohort, in the order the analyses list it.
G7_COHORT = (
    "Canada",
    "United States",
    "United Kingdom",
    "France",
    "Germany",
    "Italy",
    "Japan",
)

# Share of population at which the "half dosed" date is taken.
HALF_FRACTION = "0.5"

# Coverage milestones: shares of population with at least one dose.
MILESTONE_FRACTIONS = ("0.25", "0.5", "0.75")

# Length, in rows, of the trailing windows ("7-day" averages).
TRAILING_ROWS = 7

# Number of rows in the coverage league table.
TOP_K = 10

# Count columns of the case feed and the case panel.
CASE_COUNT_COLUMNS = ("population", "total_cases", "new_cases", "total_deaths", "new_deaths")

# Count columns of the vaccination feed.
VACCINATION_COUNT_COLUMNS = (
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "new_vaccinations",
)

# Metrics the dashboard slicer can unpivot.
SLICE_METRICS = ("new_cases", "new_deaths", "total_cases", "total_deaths")
