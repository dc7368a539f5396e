"""The film catalogue feed: six weekly dumps of people, titles, crews, episodes, credits and ratings."""

from snapsync.spec import DimensionSpec, FeedSpec, Field, ListSpec, TableSpec

# Header names in source column order, with the maximum column widths allowed by downstream databases.
PEOPLE = TableSpec(
    "name_basics",
    (
        Field("nconst", 12),
        Field("primaryName", 255),
        Field("birthYear", 10),
        Field("deathYear", 10),
        Field("primaryProfession", 255),
        Field("knownForTitles"),
    ),
    key=("nconst",),
    lookups=("primaryname",),
)
TITLES = TableSpec(
    "title_basics",
    (
        Field("tconst", 12),
        Field("titleType", 32),
        Field("primaryTitle", 1024),
        Field("originalTitle", 1024),
        Field("isAdult", 4),
        Field("startYear", 10),
        Field("endYear", 10),
        Field("runtimeMinutes", 10),
        Field("genres", 255),
    ),
    key=("tconst",),
    lookups=("startyear", "genres"),
)
CREWS = TableSpec(
    "title_crew",
    (Field("tconst", 12), Field("directors"), Field("writers")),
    key=("tconst",),
)
EPISODES = TableSpec(
    "title_episode",
    (
        Field("tconst", 12),
        Field("parentTconst", 12),
        Field("seasonNumber", 10),
        Field("episodeNumber", 10),
    ),
    key=("tconst",),
)
CREDITS = TableSpec(
    "title_principals",
    (
        Field("tconst", 12),
        Field("ordering", 10),
        Field("nconst", 12),
        Field("category", 64),
        Field("job"),
        Field("characters"),
    ),
    key=("tconst", "ordering"),
)
RATINGS = TableSpec(
    "title_ratings",
    (Field("tconst", 12), Field("averageRating", 8), Field("numVotes", 16)),
    key=("tconst",),
)

TABLES = (PEOPLE, TITLES, CREWS, EPISODES, CREDITS, RATINGS)

GENRES = ListSpec(
    TITLES,
    "genres",
    DimensionSpec("genres", "genre_id", "genre_name", width=64),
    bridge="title_genres",
    max_tokens=3,
)
PROFESSIONS = ListSpec(
    PEOPLE,
    "primaryprofession",
    DimensionSpec("professions", "profession_id", "profession_name", folded=True),
    bridge="person_professions",
)

FEED = FeedSpec(TABLES, lists=(GENRES,))
