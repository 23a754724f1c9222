"""Fixed vocabularies of leader pages.

These lists are defaults; every operator that uses one takes it as an argument,
so other leaderboards can supply their own.
"""

# The statistic labels a leader entry may carry, matched exactly (24 labels).
VALID_STATS = (
    "Batting Average", "Home Runs", "Runs Batted In", "RBI", "Hits",
    "Stolen Bases", "Strikeouts", "Earned Run Average", "ERA", "Wins",
    "Runs", "Doubles", "Triples", "Total Bases", "Slugging Average",
    "On Base Percentage", "Base on Balls", "Saves", "Complete Games",
    "Shutouts", "Games", "Winning Percentage", "Games Pitched",
    "Innings Pitched",
)

# Division and league headers that appear in the statistic cell (7 labels).
JUNK_STATS = (
    "East", "West", "Central", "A.L.", "N.L.",
    "American League", "National League",
)

# The subset of junk labels the dashboard's leaders table filters again.
TABLE_JUNK_STATS = ("East", "West", "Central", "A.L.", "N.L.")

# Lowercased header words that mark a table's header row.
HEADER_WORDS = ("statistic", "stat", "category")

# Substrings of navigation and section rows in the statistic cell.
NAV_MARKERS = ("<-", "->", "Review", "Hitting", "Pitching")

# The one non-numeric placeholder name that pages print in the player cell.
ROSTER_PLACEHOLDER = "Team | Roster"

# Slug of a label -> column of the wide player table built while scraping.
INGEST_STATS = {
    "batting_average": "batting_avg",
    "home_runs": "home_runs",
    "runs_batted_in": "rbi",
    "hits": "hits",
    "stolen_bases": "stolen_bases",
    "strikeouts": "so",
    "earned_run_average": "era",
    "wins": "wins",
}

# The eight stat columns of the stored wide player table, in stored order.
PLAYER_STATS = (
    "batting_avg", "home_runs", "rbi", "hits", "stolen_bases", "so", "era", "wins",
)

# Label -> column map of the report datasets, in its natural order (22 labels).
REPORT_MAP = (
    ("Home Runs", "home_runs"),
    ("Batting Average", "batting_avg"),
    ("Hits", "hits"),
    ("Stolen Bases", "stolen_bases"),
    ("ERA", "era"),
    ("Earned Run Average", "era"),
    ("Wins", "wins"),
    ("Strikeouts", "so"),
    ("RBI", "rbi"),
    ("Runs Batted In", "rbi"),
    ("Runs", "runs"),
    ("Doubles", "doubles"),
    ("Triples", "triples"),
    ("Saves", "saves"),
    ("Slugging Average", "slg"),
    ("On Base Percentage", "obp"),
    ("Base on Balls", "bb"),
    ("Total Bases", "total_bases"),
    ("Winning Percentage", "win_pct"),
    ("Complete Games", "cg"),
    ("Shutouts", "sho"),
    ("Games", "games"),
)

# The twenty report columns, in the order of first appearance in the map.
REPORT_STATS = tuple(dict.fromkeys(col for _, col in REPORT_MAP))

# Display label of a report column: the last label that maps to it.
REPORT_LABELS = {col: label for label, col in REPORT_MAP}

# Keys of the wide tables.
PLAYER_KEY = ("year", "league", "player_name")
SEASON_KEY = ("year", "league", "player_name", "team")

# Columns that identify one leader entry once cleaned.
ENTRY_COLUMNS = ("year", "league", "statistic", "player", "team", "value")

# Text a CSV reader treats as missing (as pandas' default missing markers).
CSV_NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN",
    "1.#IND", "1.#QNAN",
)

# Leagues of the two yearly leader pages and their URL suffix letters.
MAJOR_LEAGUES = (("AL", "a"), ("NL", "n"))
