"""Reference SQL for the flat query results, stated independently of the Spark plans.

Each constant is plain SQL (DuckDB dialect) over the input tables registered
as views under their own names (``title_basics``, ``title_ratings``,
``name_basics``, ``title_principals``, ``box_office_feed``,
``credit_batches``).  Tests run it next to the Spark job on the same tables
and compare the rows; it is a statement of the expected answer, not a plan.
"""

from __future__ import annotations

from reelframe.sources.schemas import DUMPS

# Shared definitions of the normalised catalogue.
CATALOGUE_CTES = """
titles AS (
  SELECT CAST(substr(b.tconst, 3) AS BIGINT) AS title_id, b.titleType AS type, b.primaryTitle AS title,
         b.originalTitle AS original_title, b.startYear AS start_year, b.endYear AS end_year,
         b.runtimeMinutes AS runtime, r.averageRating AS avg_rating, r.numVotes AS num_votes, b.genres
  FROM title_basics b LEFT JOIN title_ratings r ON r.tconst = b.tconst
  WHERE b.isAdult IS DISTINCT FROM 1
),
genre_pairs AS (
  SELECT DISTINCT title_id, g AS genre
  FROM (SELECT title_id, unnest(string_split(genres, ',')) AS g FROM titles WHERE genres IS NOT NULL)
  WHERE g IS NOT NULL AND g <> ''
),
genres AS (
  SELECT CAST(row_number() OVER (ORDER BY genre) AS BIGINT) AS genre_id, genre
  FROM (SELECT DISTINCT genre FROM genre_pairs)
),
title_genres AS (SELECT g.genre_id, p.title_id FROM genre_pairs p JOIN genres g ON g.genre = p.genre),
members AS (
  SELECT CAST(substr(nconst, 3) AS BIGINT) AS member_id, primaryName AS name,
         birthYear AS birth_year, deathYear AS death_year
  FROM name_basics
),
title_roles AS (
  SELECT DISTINCT CASE category WHEN 'actress' THEN 'actor' ELSE category END AS role,
         CAST(substr(nconst, 3) AS BIGINT) AS person_id, CAST(substr(tconst, 3) AS BIGINT) AS title_id
  FROM title_principals
  WHERE category IN ('producer', 'director', 'writer', 'actor', 'actress')
    AND nconst IS NOT NULL
    AND tconst IN (SELECT tconst FROM title_basics WHERE isAdult IS DISTINCT FROM 1)
    AND nconst IN (SELECT nconst FROM name_basics)
),
parsed AS (
  SELECT nconst, tconst,
         CASE WHEN json_valid(characters) AND json_type(characters) = 'ARRAY'
              THEN CAST(from_json(characters, '["VARCHAR"]') AS VARCHAR[]) END AS names
  FROM title_principals
  WHERE characters IS NOT NULL
),
characters AS (
  SELECT CAST(row_number() OVER (ORDER BY character) AS BIGINT) AS character_id, character
  FROM (SELECT DISTINCT character FROM (SELECT unnest(names) AS character FROM parsed) WHERE character IS NOT NULL)
),
cast_roles AS (
  SELECT DISTINCT p.actor_id, p.title_id, c.character_id
  FROM (
    SELECT CAST(substr(nconst, 3) AS BIGINT) AS actor_id, CAST(substr(tconst, 3) AS BIGINT) AS title_id,
           unnest(names) AS character
    FROM parsed WHERE nconst IS NOT NULL
  ) p
  JOIN characters c ON c.character = p.character
  WHERE EXISTS (SELECT 1 FROM title_roles r WHERE r.role = 'actor' AND r.person_id = p.actor_id AND r.title_id = p.title_id)
)
"""

# Title documents reduced to their flat fields and array sizes, for document queries.
DOCUMENT_CTES = CATALOGUE_CTES + """,
docs AS (
  SELECT t.title_id AS _id, replace(t.type, '"', '''') AS type, replace(t.title, '"', '''') AS title,
         replace(t.original_title, '"', '''') AS originaltitle, t.start_year AS startyear, t.runtime,
         t.avg_rating AS avgrating, t.num_votes AS numvotes
  FROM titles t
),
doc_genres AS (SELECT p.title_id AS _id, p.genre FROM genre_pairs p),
doc_actors AS (SELECT DISTINCT actor_id AS member, title_id AS _id FROM cast_roles),
member_docs AS (
  SELECT member_id AS _id, replace(name, '"', '''') AS name, birth_year AS birthYear, death_year AS deathYear FROM members
)
"""

# The cleaned box-office feed.
FEED_CTES = """
flat AS (
  SELECT line_no, title_ID.value AS id_text, titleLabel.value AS titleLabel,
         box_office_currencyLabel.value AS currency, box_office.value AS box_office_text, cost.value AS cost_text,
         distributorLabel.value AS distributorLabel, MPAA_film_ratingLabel.value AS MPAA_film_ratingLabel
  FROM box_office_feed
),
rates(label, rate) AS (VALUES
  ('United States dollar', 1.0), ('Hong Kong dollar', 0.13), ('Indian rupee', 0.013), ('Egyptian pound', 0.064),
  ('euro', 1.11), ('Australian dollar', 0.74), ('Russian ruble', 0.0093), ('pound sterling', 1.32),
  ('Thai baht', 0.030), ('Philippine peso', 0.019), ('Czech koruna', 0.044), ('1', 1.0), ('person', 1.0)
),
firsts AS (
  SELECT id_text, min(line_no) AS line_no FROM flat
  WHERE regexp_full_match(id_text, 'tt[0-9]+') GROUP BY id_text
),
clean AS (
  SELECT f.line_no,
         CASE WHEN fi.line_no IS NOT NULL THEN CAST(substr(f.id_text, 3) AS BIGINT) END AS _id,
         f.titleLabel,
         CASE WHEN regexp_full_match(f.box_office_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(f.box_office_text AS DOUBLE) * CAST(r.rate AS DOUBLE) END AS box_office,
         CASE WHEN regexp_full_match(f.cost_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(f.cost_text AS DOUBLE) * CAST(r.rate AS DOUBLE) END AS cost,
         f.distributorLabel, f.MPAA_film_ratingLabel, f.currency
  FROM flat f
  LEFT JOIN rates r ON r.label = f.currency
  LEFT JOIN firsts fi ON fi.id_text = f.id_text AND fi.line_no = f.line_no
)
"""

MOVIE_PEOPLE = """
SELECT CAST(substr(nconst, 3) AS BIGINT) AS person_id, primaryName AS primary_name FROM name_basics
"""

MOVIE_CREW = """
SELECT DISTINCT category AS role, CAST(substr(p.tconst, 3) AS BIGINT) AS title_id, CAST(substr(p.nconst, 3) AS BIGINT) AS person_id
FROM title_principals p
WHERE p.category IN ('actor', 'writer', 'director', 'producer')
  AND p.tconst IN (SELECT tconst FROM title_basics WHERE titleType = 'movie' AND isAdult = 0)
  AND p.nconst IN (SELECT nconst FROM name_basics)
"""

BUILD_MOVIE_SCHEMA = """
WITH crew AS (""" + MOVIE_CREW + """)
SELECT 'movie' AS "table", CAST(count(*) AS BIGINT) AS rows FROM title_basics WHERE titleType = 'movie' AND isAdult = 0
UNION ALL SELECT 'rating', CAST(count(*) AS BIGINT) FROM title_ratings
UNION ALL SELECT 'person', CAST(count(*) AS BIGINT) FROM name_basics
UNION ALL SELECT r, CAST((SELECT count(*) FROM crew WHERE role = r) AS BIGINT) FROM (VALUES ('actor'), ('writer'), ('director'), ('producer')) v(r)
"""

CATALOGUE_TITLES = "WITH " + CATALOGUE_CTES + """
SELECT title_id, type, title, original_title, start_year, end_year, runtime, avg_rating, num_votes FROM titles
"""

CATALOGUE_GENRES = "WITH " + CATALOGUE_CTES + "SELECT genre_id, genre FROM genres"

CATALOGUE_TITLE_GENRES = "WITH " + CATALOGUE_CTES + "SELECT genre_id, title_id FROM title_genres"

CATALOGUE_MEMBERS = "WITH " + CATALOGUE_CTES + "SELECT member_id, name, birth_year, death_year FROM members"

CATALOGUE_TITLE_ROLES = "WITH " + CATALOGUE_CTES + "SELECT role, person_id, title_id FROM title_roles"

CATALOGUE_CHARACTERS = "WITH " + CATALOGUE_CTES + "SELECT character_id, character FROM characters"

CATALOGUE_CAST_ROLES = "WITH " + CATALOGUE_CTES + "SELECT actor_id, title_id, character_id FROM cast_roles"

BUILD_CATALOGUE = "WITH " + CATALOGUE_CTES + """
SELECT 'title' AS "table", CAST(count(*) AS BIGINT) AS rows FROM titles
UNION ALL SELECT 'genre', CAST(count(*) AS BIGINT) FROM genres
UNION ALL SELECT 'title_genre', CAST(count(*) AS BIGINT) FROM title_genres
UNION ALL SELECT 'member', CAST(count(*) AS BIGINT) FROM members
UNION ALL SELECT 'title_producer', CAST(count(*) AS BIGINT) FROM title_roles WHERE role = 'producer'
UNION ALL SELECT 'title_director', CAST(count(*) AS BIGINT) FROM title_roles WHERE role = 'director'
UNION ALL SELECT 'title_writer', CAST(count(*) AS BIGINT) FROM title_roles WHERE role = 'writer'
UNION ALL SELECT 'title_actor', CAST(count(*) AS BIGINT) FROM title_roles WHERE role = 'actor'
UNION ALL SELECT 'character', CAST(count(*) AS BIGINT) FROM characters
UNION ALL SELECT 'actor_title_character', CAST(count(*) AS BIGINT) FROM cast_roles
"""

CHECK_CATALOGUE_CONSTRAINTS = """
SELECT c AS "constraint", CAST(0 AS BIGINT) AS violations
FROM (VALUES ('pk_title'), ('pk_genre'), ('pk_member'), ('pk_character'), ('pk_title_genre'), ('pk_title_role'),
             ('pk_cast_role'), ('fk_title_genre_title'), ('fk_title_genre_genre'), ('fk_title_role_title'),
             ('fk_title_role_member'), ('fk_cast_role_pair'), ('fk_cast_role_character'), ('nn_member_name')) v(c)
"""

DANGLING_CREDITS = """
SELECT p.tconst, p.ordering, p.nconst, p.category,
       CASE WHEN n.nconst IS NULL AND t.tconst IS NULL THEN 'both' WHEN n.nconst IS NULL THEN 'person' ELSE 'title' END AS missing
FROM title_principals p
LEFT JOIN name_basics n ON n.nconst = p.nconst
LEFT JOIN title_basics t ON t.tconst = p.tconst
WHERE n.nconst IS NULL OR t.tconst IS NULL
"""

MEMBER_DOCUMENTS = "WITH " + DOCUMENT_CTES + "SELECT _id, name, birthYear, deathYear FROM member_docs"

DOC_ACTORS_BY_PREFIX = "WITH " + DOCUMENT_CTES + """
SELECT d._id AS title_id, m._id AS member_id, m.name
FROM docs d JOIN doc_actors a ON a._id = d._id JOIN member_docs m ON m._id = a.member
WHERE d.startyear IS DISTINCT FROM 2014 AND regexp_matches(m.name, '^Phi*') AND m.deathYear IS NULL
"""

DOC_GENRE_PRODUCERS = "WITH " + DOCUMENT_CTES + """
SELECT m.name, CAST(count(*) AS BIGINT) AS count
FROM docs d JOIN title_roles r ON r.title_id = d._id AND r.role = 'producer' JOIN member_docs m ON m._id = r.person_id
WHERE d.startyear = 2017 AND d._id IN (SELECT _id FROM doc_genres WHERE genre = 'Talk-Show') AND contains(m.name, 'Gill')
GROUP BY m.name HAVING count(*) >= 50
"""

DOC_WRITER_AVG_RUNTIME = "WITH " + DOCUMENT_CTES + """
SELECT avg(d.runtime) AS avg_runtime
FROM docs d JOIN title_roles r ON r.title_id = d._id AND r.role = 'writer' JOIN member_docs m ON m._id = r.person_id
WHERE contains(m.name, 'Bhardwaj')
HAVING count(*) > 0
"""

DOC_LONG_RUN_PRODUCERS = "WITH " + DOCUMENT_CTES + """
SELECT m.name, CAST(count(*) AS BIGINT) AS titles
FROM docs d JOIN title_roles r ON r.title_id = d._id AND r.role = 'producer' JOIN member_docs m ON m._id = r.person_id
WHERE d.type = 'movie' AND d.runtime >= 120
GROUP BY m.name
"""

RATING_DISTRIBUTION_BY_GENRE = "WITH " + DOCUMENT_CTES + """,
rated AS (
  SELECT g.genre, d.avgrating AS r FROM docs d JOIN doc_genres g ON g._id = d._id
  WHERE d.avgrating IS NOT NULL AND d.numvotes >= 10001
),
stats AS (
  SELECT genre, CAST(count(*) AS BIGINT) AS n, min(r) AS min, max(r) AS max,
         quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.5) AS median, quantile_cont(r, 0.75) AS q3
  FROM rated GROUP BY genre
)
SELECT s.genre, s.n, s.min, s.q1, s.median, s.q3, s.max,
       min(r.r) FILTER (WHERE r.r BETWEEN s.q1 - 1.5 * (s.q3 - s.q1) AND s.q3 + 1.5 * (s.q3 - s.q1)) AS lower_whisker,
       max(r.r) FILTER (WHERE r.r BETWEEN s.q1 - 1.5 * (s.q3 - s.q1) AND s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE NOT (r.r BETWEEN s.q1 - 1.5 * (s.q3 - s.q1) AND s.q3 + 1.5 * (s.q3 - s.q1))) AS BIGINT) AS outliers
FROM stats s JOIN rated r ON r.genre = s.genre
GROUP BY s.genre, s.n, s.min, s.q1, s.median, s.q3, s.max
"""

AVG_CAST_SIZE_BY_GENRE = "WITH " + DOCUMENT_CTES + """,
sizes AS (SELECT _id, count(*) AS n FROM doc_actors GROUP BY _id)
SELECT g.genre, avg(s.n) AS avg_cast FROM sizes s JOIN doc_genres g ON g._id = s._id GROUP BY g.genre
"""

TITLES_PER_YEAR = "WITH " + CATALOGUE_CTES + """
SELECT start_year, CAST(count(*) AS BIGINT) AS titles FROM titles GROUP BY start_year
"""

REL_CREDITS_WITHOUT_ROLE = "WITH " + CATALOGUE_CTES + """
SELECT CAST(count(*) AS BIGINT) AS credits FROM title_roles r
WHERE r.role = 'actor'
  AND NOT EXISTS (SELECT 1 FROM cast_roles c WHERE c.actor_id = r.person_id AND c.title_id = r.title_id)
"""

REL_ACTORS_BY_PREFIX = "WITH " + CATALOGUE_CTES + """
SELECT m.member_id, m.name, t.title_id, t.start_year, t.end_year
FROM title_roles r JOIN members m ON m.member_id = r.person_id JOIN titles t ON t.title_id = r.title_id
WHERE r.role = 'actor' AND starts_with(m.name, 'Phi') AND m.death_year IS NULL
  AND t.type = 'movie' AND t.start_year IS NOT NULL AND t.start_year <> 2014
"""

ACTORS_BY_PREFIX_WITHOUT_YEAR = "WITH " + CATALOGUE_CTES + """,
acted AS (
  SELECT r.person_id, t.title_id, t.start_year FROM title_roles r JOIN titles t ON t.title_id = r.title_id
  WHERE r.role = 'actor' AND t.type = 'movie'
)
SELECT m.member_id, m.name, CAST(count(*) AS BIGINT) AS movies
FROM acted a JOIN members m ON m.member_id = a.person_id
WHERE starts_with(m.name, 'Phi') AND m.death_year IS NULL
  AND a.person_id NOT IN (SELECT person_id FROM acted WHERE start_year = 2014)
GROUP BY m.member_id, m.name
"""

REL_GENRE_PRODUCERS = "WITH " + CATALOGUE_CTES + """
SELECT m.member_id, m.name, CAST(count(*) AS BIGINT) AS shows
FROM title_roles r JOIN members m ON m.member_id = r.person_id JOIN titles t ON t.title_id = r.title_id
WHERE r.role = 'producer' AND contains(m.name, 'Gill') AND t.start_year = 2017
  AND t.title_id IN (SELECT tg.title_id FROM title_genres tg JOIN genres g ON g.genre_id = tg.genre_id WHERE g.genre = 'Talk-Show')
GROUP BY m.member_id, m.name
ORDER BY shows DESC
"""

REL_LONG_RUN_PRODUCERS = "WITH " + CATALOGUE_CTES + """
SELECT m.member_id, m.name, CAST(count(*) AS BIGINT) AS titles
FROM title_roles r JOIN members m ON m.member_id = r.person_id JOIN titles t ON t.title_id = r.title_id
WHERE r.role = 'producer' AND m.death_year IS NULL AND t.runtime > 120
GROUP BY m.member_id, m.name
ORDER BY titles DESC
"""

REL_ACTORS_BY_ROLE = "WITH " + CATALOGUE_CTES + """
SELECT m.member_id, m.name FROM members m
WHERE m.death_year IS NULL AND m.member_id IN (
  SELECT c.actor_id FROM cast_roles c JOIN characters ch ON ch.character_id = c.character_id WHERE ch.character = 'Jesus Christ')
"""

RAW_ACTORS_BY_PREFIX = """
SELECT p.nconst, n.primaryName, t.primaryTitle, t.startYear
FROM title_principals p JOIN name_basics n ON n.nconst = p.nconst JOIN title_basics t ON t.tconst = p.tconst
WHERE p.category = 'actor' AND starts_with(n.primaryName, 'Phi') AND n.deathYear IS NULL
  AND t.titleType = 'movie' AND t.startYear IS DISTINCT FROM 2014
"""

RAW_GENRE_PRODUCERS = """
SELECT p.nconst, n.primaryName, CAST(count(*) AS BIGINT) AS talkShowCount
FROM title_principals p JOIN name_basics n ON n.nconst = p.nconst JOIN title_basics t ON t.tconst = p.tconst
WHERE p.category = 'producer' AND t.startYear = 2017 AND list_contains(string_split(t.genres, ','), 'Talk-Show')
  AND contains(n.primaryName, 'Gill')
GROUP BY p.nconst, n.primaryName
ORDER BY talkShowCount DESC
"""

RAW_LONG_RUN_PRODUCERS = """
SELECT p.nconst, n.primaryName, CAST(count(*) AS BIGINT) AS titleCount
FROM title_principals p JOIN name_basics n ON n.nconst = p.nconst JOIN title_basics t ON t.tconst = p.tconst
WHERE p.category = 'producer' AND t.runtimeMinutes > 120 AND n.deathYear IS NULL
GROUP BY p.nconst, n.primaryName
ORDER BY titleCount DESC
"""

TOP_LONG_RUN_PRODUCERS = """
SELECT CAST(row_number() OVER (ORDER BY titleCount DESC, nconst) AS INTEGER) AS rank, nconst, primaryName, titleCount
FROM (""" + RAW_LONG_RUN_PRODUCERS.replace("ORDER BY titleCount DESC", "") + """)
ORDER BY rank LIMIT 10
"""

RAW_ACTORS_BY_ROLE = """
WITH parsed AS (
  SELECT p.*, CASE WHEN json_valid(p.characters) AND json_type(p.characters) = 'ARRAY'
                   THEN CAST(from_json(p.characters, '["VARCHAR"]') AS VARCHAR[]) END AS roles
  FROM title_principals p
)
SELECT p.nconst, n.primaryName, n.deathYear
FROM parsed p JOIN name_basics n ON n.nconst = p.nconst
WHERE p.category = 'actor' AND n.deathYear IS NULL AND p.tconst IN (SELECT tconst FROM title_basics)
  AND len(p.roles) = 1 AND p.roles[1] IN ('Jesus', 'Christ')
"""

_FEATURE = """,
feature AS (SELECT * FROM titles WHERE type = 'movie' AND runtime > 75),
comedy AS (SELECT tg.title_id FROM title_genres tg JOIN genres g ON g.genre_id = tg.genre_id WHERE g.genre = 'Comedy'),
src_in AS (SELECT title_id AS id, title, start_year AS year FROM feature WHERE title_id IN (SELECT title_id FROM comedy)),
src_out AS (SELECT title_id AS id, title, start_year AS year FROM feature WHERE title_id NOT IN (SELECT title_id FROM comedy)),
acted AS (SELECT person_id AS actor, title_id AS title FROM title_roles WHERE role = 'actor' AND title_id IN (SELECT title_id FROM feature)),
actors_in AS (
  SELECT member_id AS id, name, birth_year AS birthyear, death_year AS deathyear FROM members
  WHERE member_id IN (SELECT actor FROM acted WHERE title IN (SELECT id FROM src_in))
),
actors_out AS (
  SELECT member_id AS id, name, birth_year AS birthyear, death_year AS deathyear FROM members
  WHERE member_id IN (SELECT actor FROM acted) AND member_id NOT IN (SELECT actor FROM acted WHERE title IN (SELECT id FROM src_in))
),
all_movie AS (SELECT *, 'Comedy' AS genre FROM src_in UNION ALL SELECT *, 'Non-Comedy' AS genre FROM src_out),
all_actor AS (SELECT * FROM actors_in UNION ALL SELECT * FROM actors_out)
"""

VIEW_CTES = CATALOGUE_CTES + _FEATURE

FEATURE_MOVIES = "WITH " + VIEW_CTES + """
SELECT title_id, type, title, original_title, start_year, end_year, runtime, avg_rating, num_votes FROM feature
"""

MOVIES_IN_GENRE = "WITH " + VIEW_CTES + "SELECT id, title, year FROM src_in"

MOVIES_NOT_IN_GENRE = "WITH " + VIEW_CTES + "SELECT id, title, year FROM src_out"

ACTORS_IN_GENRE = "WITH " + VIEW_CTES + "SELECT id, name, birthyear, deathyear FROM actors_in"

ACTORS_NEVER_IN_GENRE = "WITH " + VIEW_CTES + "SELECT id, name, birthyear, deathyear FROM actors_out"

ACTED_IN = "WITH " + VIEW_CTES + "SELECT actor, title FROM acted"

GLOBAL_MOVIES = "WITH " + VIEW_CTES + "SELECT id, title, year, genre FROM all_movie"

GLOBAL_ACTORS = "WITH " + VIEW_CTES + "SELECT id, name, birthyear, deathyear FROM all_actor"

PUBLISH_GLOBAL_VIEWS = "WITH " + VIEW_CTES + """
SELECT 'all_movie' AS view, CAST(count(*) AS BIGINT) AS rows FROM all_movie
UNION ALL SELECT 'all_actor', CAST(count(*) AS BIGINT) FROM all_actor
UNION ALL SELECT 'all_movie_actor', CAST(count(*) AS BIGINT) FROM acted
"""

GLOBAL_PROLIFIC_ACTORS = "WITH " + VIEW_CTES + """
SELECT a.id, a.name, a.birthyear, a.deathyear, CAST(count(*) AS BIGINT) AS moviecount
FROM all_actor a JOIN acted x ON x.actor = a.id JOIN all_movie m ON m.id = x.title
WHERE a.deathyear IS NULL AND m.year BETWEEN 2000 AND 2005
GROUP BY a.id, a.name, a.birthyear, a.deathyear
HAVING count(*) > 10
"""

GLOBAL_ACTORS_NEVER_IN_GENRE = "WITH " + VIEW_CTES + """
SELECT a.id, a.name, a.birthyear, a.deathyear FROM all_actor a
WHERE starts_with(a.name, 'Ja')
  AND NOT EXISTS (SELECT 1 FROM acted x JOIN all_movie m ON m.id = x.title WHERE x.actor = a.id AND m.genre = 'Comedy')
"""

CONVERT_CURRENCY = "WITH " + FEED_CTES + """
SELECT f.line_no, f.currency,
       CASE WHEN regexp_full_match(f.box_office_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(f.box_office_text AS DOUBLE) * CAST(r.rate AS DOUBLE) END AS box_office_usd,
       CASE WHEN regexp_full_match(f.cost_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(f.cost_text AS DOUBLE) * CAST(r.rate AS DOUBLE) END AS cost_usd
FROM flat f LEFT JOIN rates r ON r.label = f.currency
"""

CLEAN_FEED = "WITH " + FEED_CTES + """
SELECT line_no, _id, titleLabel, box_office, cost, distributorLabel, MPAA_film_ratingLabel FROM clean
"""

ENRICH_BY_ID = "WITH " + CATALOGUE_CTES + "," + FEED_CTES + """
SELECT t.title_id AS _id, c.box_office AS boxofficerevenue, c.cost, c.distributorLabel AS distributor,
       c.MPAA_film_ratingLabel AS ratingLabel, c.titleLabel
FROM titles t LEFT JOIN clean c ON c._id = t.title_id
"""

COUNT_ENRICHED = "WITH " + CATALOGUE_CTES + "," + FEED_CTES + """
SELECT CAST(count(*) AS BIGINT) AS enriched FROM titles t JOIN clean c ON c._id = t.title_id
WHERE c.box_office IS NOT NULL OR c.cost IS NOT NULL OR c.distributorLabel IS NOT NULL
   OR c.MPAA_film_ratingLabel IS NOT NULL OR c.titleLabel IS NOT NULL
"""

_PICKED = """,
picked AS (
  SELECT * FROM clean
  WHERE titleLabel IS NOT NULL AND line_no IN (SELECT min(line_no) FROM clean WHERE titleLabel IS NOT NULL GROUP BY titleLabel)
)
"""

ENRICH_BY_TITLE = "WITH " + DOCUMENT_CTES + "," + FEED_CTES + _PICKED + """
SELECT d._id, p.box_office, p.cost, p.distributorLabel, p.MPAA_film_ratingLabel
FROM docs d LEFT JOIN picked p ON p.titleLabel = d.title
"""

ENRICH_BY_TITLE_TWO_KEYS = "WITH " + DOCUMENT_CTES + "," + FEED_CTES + _PICKED + """,
matched AS (
  SELECT d._id, p.*, row_number() OVER (PARTITION BY d._id ORDER BY p.line_no) AS rn
  FROM docs d JOIN picked p ON p.titleLabel = d.title OR p.titleLabel = d.originaltitle
)
SELECT d._id, m.box_office, m.cost, m.distributorLabel, m.MPAA_film_ratingLabel
FROM docs d LEFT JOIN matched m ON m._id = d._id AND m.rn = 1
"""

TITLE_TYPE_COUNTS_BY_DECADE = "WITH " + CATALOGUE_CTES + """
SELECT type, CAST(floor(start_year / 10.0) * 10 AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS titles,
       avg(avg_rating) AS avg_rating, avg(num_votes) AS avg_votes
FROM titles GROUP BY ALL
"""

BOX_OFFICE_BY_GENRE = "WITH " + CATALOGUE_CTES + "," + FEED_CTES + """
SELECT g.genre, CAST(count(*) AS BIGINT) AS titles, sum(c.box_office) AS revenue, sum(c.cost) AS cost,
       CAST(count(c.box_office - c.cost) AS BIGINT) AS both_known, sum(c.box_office - c.cost) AS profit
FROM clean c JOIN genre_pairs g ON g.title_id = c._id
WHERE c.box_office IS NOT NULL OR c.cost IS NOT NULL
GROUP BY g.genre
"""

LINKAGE_QUALITY = "WITH " + CATALOGUE_CTES + "," + FEED_CTES + """,
docs AS (SELECT title_id, replace(title, '"', '\'\'') AS title FROM titles),
judged AS (SELECT * FROM clean WHERE titleLabel IS NOT NULL AND _id IN (SELECT title_id FROM docs)),
pairs AS (SELECT j._id = d.title_id AS good FROM judged j JOIN docs d ON d.title = j.titleLabel),
counts AS (
  SELECT (SELECT count(*) FROM judged) AS lines, (SELECT count(*) FROM pairs) AS matches,
         (SELECT count(*) FROM pairs WHERE good) AS right_pairs
)
SELECT lines, matches, right_pairs AS "right", right_pairs / nullif(matches, 0) AS precision,
       right_pairs / nullif(lines, 0) AS recall
FROM counts
"""

PROFILE_RAW_DUMPS = "\nUNION ALL\n".join(
    f"""SELECT '{dump}' AS dump, '{column}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count({column}) AS BIGINT) AS missing, CAST(count(DISTINCT {column}) AS BIGINT) AS distinct_values,
       CAST(count(*) FILTER (regexp_full_match(CAST({column} AS VARCHAR), '-?[0-9]+')) AS BIGINT) AS whole_numbers
FROM {dump}"""
    for dump, schema in DUMPS.items()
    for column in schema.fieldNames()
)

FEED_TITLES_WITH_SEVERAL_MATCHES = "WITH " + DOCUMENT_CTES + "," + FEED_CTES + """
SELECT l.titleLabel, CAST(count(*) AS BIGINT) AS matches
FROM (SELECT DISTINCT titleLabel FROM clean WHERE titleLabel IS NOT NULL) l JOIN docs d ON d.title = l.titleLabel
GROUP BY l.titleLabel HAVING count(*) >= 2
"""

LINKAGE_REPORT = "WITH " + DOCUMENT_CTES + "," + FEED_CTES + _PICKED + """,
by_title AS (
  SELECT CAST(count(*) AS BIGINT) AS n FROM docs d JOIN picked p ON p.titleLabel = d.title
  WHERE p.box_office IS NOT NULL OR p.cost IS NOT NULL OR p.distributorLabel IS NOT NULL OR p.MPAA_film_ratingLabel IS NOT NULL
),
by_id AS (
  SELECT CAST(count(*) AS BIGINT) AS n FROM docs d JOIN clean c ON c._id = d._id
  WHERE c.box_office IS NOT NULL OR c.cost IS NOT NULL OR c.distributorLabel IS NOT NULL
     OR c.MPAA_film_ratingLabel IS NOT NULL OR c.titleLabel IS NOT NULL
),
several AS (
  SELECT CAST(count(*) AS BIGINT) AS n FROM (
    SELECT l.titleLabel FROM (SELECT DISTINCT titleLabel FROM clean WHERE titleLabel IS NOT NULL) l
    JOIN docs d ON d.title = l.titleLabel GROUP BY l.titleLabel HAVING count(*) >= 2)
)
SELECT by_title.n AS changed_by_title, by_id.n AS matched_by_id, by_title.n - by_id.n AS difference,
       several.n AS labels_with_several_matches
FROM by_title, by_id, several
"""

_WIDE = """,
singles AS (
  SELECT c.* FROM cast_roles c
  JOIN (SELECT actor_id, title_id FROM cast_roles GROUP BY actor_id, title_id HAVING count(*) = 1) s
    ON s.actor_id = c.actor_id AND s.title_id = c.title_id
),
wide AS (
  SELECT t.title_id AS movieid, t.type, t.start_year AS startyear, t.runtime, t.avg_rating AS avgrating,
         g.genre_id AS genreid, g.genre, m.member_id AS memberid, m.birth_year AS birthyear, ch.character
  FROM singles s
  JOIN titles t ON t.title_id = s.title_id
  JOIN title_genres tg ON tg.title_id = s.title_id
  JOIN genres g ON g.genre_id = tg.genre_id
  JOIN members m ON m.member_id = s.actor_id
  JOIN characters ch ON ch.character_id = s.character_id
  WHERE t.runtime >= 90
)
"""

BUILD_WIDE_RELATION = "WITH " + CATALOGUE_CTES + _WIDE + "SELECT * FROM wide"

FD_VIOLATIONS = "WITH " + CATALOGUE_CTES + _WIDE + """
SELECT type, startyear, CAST(count(DISTINCT runtime) AS BIGINT) AS distinct_values
FROM wide GROUP BY type, startyear HAVING count(DISTINCT runtime) > 1
"""

_BASKETS = """,
baskets AS (
  SELECT DISTINCT r.title_id AS movie, r.person_id AS actor
  FROM title_roles r JOIN titles t ON t.title_id = r.title_id
  WHERE r.role = 'actor' AND t.type = 'movie' AND t.avg_rating > 5
),
l1 AS (SELECT actor AS actor1, CAST(count(*) AS BIGINT) AS support FROM baskets GROUP BY actor HAVING count(*) >= 5),
l2 AS (
  SELECT a.actor AS actor1, b.actor AS actor2, CAST(count(*) AS BIGINT) AS support
  FROM baskets a JOIN baskets b ON a.movie = b.movie AND a.actor > b.actor
  WHERE a.actor IN (SELECT actor1 FROM l1) AND b.actor IN (SELECT actor1 FROM l1)
  GROUP BY a.actor, b.actor HAVING count(*) >= 5
),
l3 AS (
  SELECT a.actor AS actor1, b.actor AS actor2, c.actor AS actor3, CAST(count(*) AS BIGINT) AS support
  FROM baskets a JOIN baskets b ON a.movie = b.movie AND a.actor > b.actor
                 JOIN baskets c ON c.movie = a.movie AND b.actor > c.actor
  WHERE EXISTS (SELECT 1 FROM l2 WHERE l2.actor1 = a.actor AND l2.actor2 = b.actor)
    AND EXISTS (SELECT 1 FROM l2 WHERE l2.actor1 = a.actor AND l2.actor2 = c.actor)
    AND EXISTS (SELECT 1 FROM l2 WHERE l2.actor1 = b.actor AND l2.actor2 = c.actor)
  GROUP BY a.actor, b.actor, c.actor HAVING count(*) >= 5
)
"""

BUILD_BASKETS = "WITH " + CATALOGUE_CTES + _BASKETS + "SELECT movie, actor FROM baskets"

FREQUENT_ITEMS = "WITH " + CATALOGUE_CTES + _BASKETS + "SELECT actor1, support FROM l1"

FREQUENT_PAIRS = "WITH " + CATALOGUE_CTES + _BASKETS + "SELECT actor1, actor2, support FROM l2"

FREQUENT_TRIPLES = "WITH " + CATALOGUE_CTES + _BASKETS + "SELECT actor1, actor2, actor3, support FROM l3"

CLUSTER_POPULATION_FLAT = "WITH " + CATALOGUE_CTES + """
SELECT title_id, start_year, avg_rating FROM titles
WHERE type = 'movie' AND num_votes > 10000 AND start_year IS NOT NULL AND avg_rating IS NOT NULL
"""

EXPORT_DOCUMENTS = "WITH " + CATALOGUE_CTES + """
SELECT 'members' AS collection, CAST(count(*) AS BIGINT) AS documents FROM members
UNION ALL SELECT 'movies', CAST(count(*) AS BIGINT) FROM titles
"""

WRITE_LOOKUP_LAYOUT = "WITH " + CATALOGUE_CTES + """
SELECT 'members' AS "table", CAST(count(*) AS BIGINT) AS rows FROM members
UNION ALL SELECT 'movies', CAST(count(*) AS BIGINT) FROM titles
"""

_POINTS = """,
pop AS (
  SELECT title_id, start_year, avg_rating FROM titles
  WHERE type = 'movie' AND num_votes > 10000 AND start_year IS NOT NULL AND avg_rating IS NOT NULL
),
bounds AS (SELECT min(start_year) AS y0, max(start_year) AS y1, min(avg_rating) AS r0, max(avg_rating) AS r1 FROM pop),
scaled AS (
  SELECT p.title_id,
         CASE WHEN b.y1 = b.y0 THEN 0.5 ELSE (CAST(p.start_year AS DOUBLE) - b.y0) / CAST(b.y1 - b.y0 AS DOUBLE) END AS x,
         CASE WHEN b.r1 = b.r0 THEN 0.5 ELSE (p.avg_rating - b.r0) / (b.r1 - b.r0) END AS y
  FROM pop p, bounds b
),
pts AS (SELECT * FROM scaled WHERE title_id IN (SELECT title_id FROM genre_pairs WHERE genre = 'Action')),
cents AS (SELECT CAST(row_number() OVER (ORDER BY title_id) AS INTEGER) AS id, x, y FROM pts ORDER BY title_id LIMIT 10),
assigned AS (
  SELECT title_id, id AS cluster, px, py FROM (
    SELECT p.title_id, c.id, p.x AS px, p.y AS py,
           row_number() OVER (PARTITION BY p.title_id ORDER BY (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y), c.id) AS rn
    FROM pts p, cents c)
  WHERE rn = 1
)
"""

KMEANS_ASSIGN = "WITH " + CATALOGUE_CTES + _POINTS + "SELECT title_id, cluster FROM assigned"

# Columns of the wide relation, in the order dependency results list them.
_WIDE_COLUMNS = ["movieid", "type", "startyear", "runtime", "avgrating", "genreid", "genre", "memberid", "birthyear", "character"]


def _fd_test(lhs: list[str], rhs: str) -> str:
    """Whether lhs -> rhs holds with NULL as a value: as many distinct lhs as distinct (lhs, rhs)."""
    left = ", ".join(f"'{c}': {c}" for c in lhs)
    return f"(SELECT count(DISTINCT {{{left}}}) = count(DISTINCT {{{left}, 'r_': {rhs}}}) FROM wide)"


FD_HOLDS = "WITH " + CATALOGUE_CTES + _WIDE + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS lhs, '{b}' AS rhs, {_fd_test([a], b)} AS holds"
    for a in _WIDE_COLUMNS
    for b in _WIDE_COLUMNS
    if a != b
)

_FD_CANDIDATES = "\nUNION ALL\n".join(
    [f"SELECT ['{a}'] AS lhs, '{r}' AS rhs, {_fd_test([a], r)} AS holds" for a in _WIDE_COLUMNS for r in _WIDE_COLUMNS if r != a]
    + [
        f"SELECT ['{a}', '{b}'] AS lhs, '{r}' AS rhs, {_fd_test([a, b], r)} AS holds"
        for i, a in enumerate(_WIDE_COLUMNS)
        for b in _WIDE_COLUMNS[i + 1 :]
        for r in _WIDE_COLUMNS
        if r not in (a, b)
    ]
)

_FD_LEVELS = ",\ncandidates AS (" + _FD_CANDIDATES + """),
single_fds AS (SELECT lhs[1] AS col, rhs FROM candidates WHERE len(lhs) = 1 AND holds)
"""

NESTED_FD_DISCOVER_MINIMAL = "WITH " + CATALOGUE_CTES + _WIDE + _FD_LEVELS + """
SELECT c.lhs, c.rhs FROM candidates c
WHERE c.holds AND NOT EXISTS (SELECT 1 FROM single_fds s WHERE s.rhs = c.rhs AND list_contains(c.lhs, s.col) AND len(c.lhs) = 2)
"""

NESTED_FD_EXPLAIN = "WITH " + CATALOGUE_CTES + _WIDE + _FD_LEVELS + """
SELECT c.lhs, c.rhs, [CASE WHEN EXISTS (SELECT 1 FROM single_fds s WHERE s.col = c.lhs[1] AND s.rhs = c.rhs) THEN c.lhs[1] ELSE c.lhs[2] END] AS implied_by
FROM candidates c
WHERE len(c.lhs) = 2 AND EXISTS (SELECT 1 FROM single_fds s WHERE s.rhs = c.rhs AND list_contains(c.lhs, s.col))
"""

# SQL for results with arrays and nested structs; used by the tests only.
NESTED_MOVIE_TITLES = """
SELECT CAST(substr(b.tconst, 3) AS BIGINT) AS title_id, b.primaryTitle AS primary_title,
       string_split(b.genres, ',') AS genres,
       CASE WHEN b.tconst IN (SELECT tconst FROM title_ratings) THEN CAST(substr(b.tconst, 3) AS BIGINT) END AS rating
FROM title_basics b WHERE b.titleType = 'movie' AND b.isAdult = 0
"""

_Q = "replace(c.character, '\"', '''')"

NESTED_TITLE_DOCUMENTS = "WITH " + CATALOGUE_CTES + """,
role_names AS (
  SELECT cr.title_id, cr.actor_id, list(""" + _Q + " ORDER BY " + _Q + """) AS roles
  FROM cast_roles cr JOIN characters c ON c.character_id = cr.character_id GROUP BY cr.title_id, cr.actor_id
)
SELECT t.title_id AS _id, replace(t.type, '"', '''') AS type, replace(t.title, '"', '''') AS title,
       replace(t.original_title, '"', '''') AS originaltitle, t.start_year AS startyear, t.end_year AS endyear,
       t.runtime, t.avg_rating AS avgrating, t.num_votes AS numvotes,
       (SELECT list(g.genre ORDER BY g.genre) FROM genre_pairs g WHERE g.title_id = t.title_id) AS genres,
       (SELECT list({'actor': r.actor_id, 'roles': r.roles} ORDER BY r.actor_id) FROM role_names r WHERE r.title_id = t.title_id) AS actors,
       (SELECT list(x.person_id ORDER BY x.person_id) FROM title_roles x WHERE x.title_id = t.title_id AND x.role = 'director') AS directors,
       (SELECT list(x.person_id ORDER BY x.person_id) FROM title_roles x WHERE x.title_id = t.title_id AND x.role = 'producer') AS producers,
       (SELECT list(x.person_id ORDER BY x.person_id) FROM title_roles x WHERE x.title_id = t.title_id AND x.role = 'writer') AS writers
FROM titles t
"""

NESTED_CLUSTER_POPULATION = "WITH " + CATALOGUE_CTES + """
SELECT t.title_id, (SELECT list(g.genre ORDER BY g.genre) FROM genre_pairs g WHERE g.title_id = t.title_id) AS genres,
       start_year, avg_rating
FROM titles t
WHERE type = 'movie' AND num_votes > 10000 AND start_year IS NOT NULL AND avg_rating IS NOT NULL
"""

NESTED_MINMAX_SCALE = "WITH " + CATALOGUE_CTES + _POINTS + "SELECT title_id, [x, y] AS kmeansnorm FROM scaled"

NESTED_KMEANS_UPDATE = "WITH " + CATALOGUE_CTES + _POINTS + """
SELECT c.id AS _id,
       CASE WHEN count(a.title_id) = 0 THEN [c.x, c.y] ELSE [avg(a.px), avg(a.py)] END AS kmeansnorm
FROM cents c LEFT JOIN assigned a ON a.cluster = c.id
GROUP BY c.id, c.x, c.y
"""

NESTED_DOC_DIRECTOR_ACTOR_TITLES = "WITH " + CATALOGUE_CTES + """
SELECT t.title_id, replace(t.original_title, '"', '''') AS originaltitle,
       d.member_id AS director_id, d.name AS director_name, a.member_id AS actor_id, a.name AS actor_name,
       (SELECT list(""" + _Q + " ORDER BY " + _Q + """)
        FROM cast_roles cr JOIN characters c ON c.character_id = cr.character_id
        WHERE cr.title_id = t.title_id AND cr.actor_id = a.member_id) AS roles
FROM titles t
JOIN title_roles rd ON rd.title_id = t.title_id AND rd.role = 'director'
JOIN (SELECT member_id, replace(name, '"', '''') AS name FROM members) d ON d.member_id = rd.person_id AND d.name = 'Orla Venn'
JOIN (SELECT DISTINCT title_id, actor_id FROM cast_roles) ca ON ca.title_id = t.title_id
JOIN (SELECT member_id, replace(name, '"', '''') AS name FROM members) a ON a.member_id = ca.actor_id AND a.name = 'Bram Kessick'
WHERE t.title_id IN (SELECT title_id FROM genre_pairs WHERE genre = 'Sci-Fi')
"""

NESTED_TITLES_WITHOUT_LIVING_MAKERS = "WITH " + DOCUMENT_CTES + """,
makers AS (SELECT DISTINCT title_id, person_id FROM title_roles WHERE role IN ('director', 'writer'))
SELECT d._id, d.title, d.startyear,
       list({'_id': m._id, 'name': m.name, 'deathYear': m.deathYear} ORDER BY m._id) AS makers, max(m.deathYear) AS last_death
FROM docs d JOIN makers k ON k.title_id = d._id JOIN member_docs m ON m._id = k.person_id
GROUP BY d._id, d.title, d.startyear HAVING count(*) = count(m.deathYear)
"""

NESTED_BY_QUERY = {
    "titles_without_living_makers": NESTED_TITLES_WITHOUT_LIVING_MAKERS,
    "movie_titles": NESTED_MOVIE_TITLES,
    "title_documents": NESTED_TITLE_DOCUMENTS,
    "cluster_population": NESTED_CLUSTER_POPULATION,
    "minmax_scale": NESTED_MINMAX_SCALE,
    "kmeans_update": NESTED_KMEANS_UPDATE,
    "doc_director_actor_titles": NESTED_DOC_DIRECTOR_ACTOR_TITLES,
    "fd_discover_minimal": NESTED_FD_DISCOVER_MINIMAL,
    "fd_explain": NESTED_FD_EXPLAIN,
}

# Query name -> reference SQL, for every query whose whole answer is stated here.
BY_QUERY = {
    "title_type_counts_by_decade": TITLE_TYPE_COUNTS_BY_DECADE,
    "box_office_by_genre": BOX_OFFICE_BY_GENRE,
    "linkage_quality": LINKAGE_QUALITY,
    "profile_raw_dumps": PROFILE_RAW_DUMPS,
    "build_movie_schema": BUILD_MOVIE_SCHEMA,
    "movie_people": MOVIE_PEOPLE,
    "movie_crew": MOVIE_CREW,
    "build_catalogue": BUILD_CATALOGUE,
    "catalogue_titles": CATALOGUE_TITLES,
    "catalogue_genres": CATALOGUE_GENRES,
    "catalogue_title_genres": CATALOGUE_TITLE_GENRES,
    "catalogue_members": CATALOGUE_MEMBERS,
    "catalogue_title_roles": CATALOGUE_TITLE_ROLES,
    "catalogue_characters": CATALOGUE_CHARACTERS,
    "catalogue_cast_roles": CATALOGUE_CAST_ROLES,
    "check_catalogue_constraints": CHECK_CATALOGUE_CONSTRAINTS,
    "dangling_credits": DANGLING_CREDITS,
    "member_documents": MEMBER_DOCUMENTS,
    "export_documents": EXPORT_DOCUMENTS,
    "write_lookup_layout": WRITE_LOOKUP_LAYOUT,
    "doc_actors_by_prefix": DOC_ACTORS_BY_PREFIX,
    "doc_genre_producers": DOC_GENRE_PRODUCERS,
    "doc_writer_avg_runtime": DOC_WRITER_AVG_RUNTIME,
    "doc_long_run_producers": DOC_LONG_RUN_PRODUCERS,
    "rating_distribution_by_genre": RATING_DISTRIBUTION_BY_GENRE,
    "avg_cast_size_by_genre": AVG_CAST_SIZE_BY_GENRE,
    "titles_per_year": TITLES_PER_YEAR,
    "rel_credits_without_role": REL_CREDITS_WITHOUT_ROLE,
    "rel_actors_by_prefix": REL_ACTORS_BY_PREFIX,
    "actors_by_prefix_without_year": ACTORS_BY_PREFIX_WITHOUT_YEAR,
    "rel_genre_producers": REL_GENRE_PRODUCERS,
    "rel_long_run_producers": REL_LONG_RUN_PRODUCERS,
    "rel_actors_by_role": REL_ACTORS_BY_ROLE,
    "raw_actors_by_prefix": RAW_ACTORS_BY_PREFIX,
    "raw_genre_producers": RAW_GENRE_PRODUCERS,
    "raw_long_run_producers": RAW_LONG_RUN_PRODUCERS,
    "raw_actors_by_role": RAW_ACTORS_BY_ROLE,
    "top_long_run_producers": TOP_LONG_RUN_PRODUCERS,
    "feature_movies": FEATURE_MOVIES,
    "movies_in_genre": MOVIES_IN_GENRE,
    "movies_not_in_genre": MOVIES_NOT_IN_GENRE,
    "actors_in_genre": ACTORS_IN_GENRE,
    "actors_never_in_genre": ACTORS_NEVER_IN_GENRE,
    "acted_in": ACTED_IN,
    "global_movies": GLOBAL_MOVIES,
    "global_actors": GLOBAL_ACTORS,
    "publish_global_views": PUBLISH_GLOBAL_VIEWS,
    "global_prolific_actors": GLOBAL_PROLIFIC_ACTORS,
    "global_actors_never_in_genre": GLOBAL_ACTORS_NEVER_IN_GENRE,
    "convert_currency": CONVERT_CURRENCY,
    "clean_feed": CLEAN_FEED,
    "feed_stream_ingest": CLEAN_FEED,
    "enrich_by_id": ENRICH_BY_ID,
    "count_enriched": COUNT_ENRICHED,
    "enrich_by_title": ENRICH_BY_TITLE,
    "enrich_by_title_two_keys": ENRICH_BY_TITLE_TWO_KEYS,
    "feed_titles_with_several_matches": FEED_TITLES_WITH_SEVERAL_MATCHES,
    "linkage_report": LINKAGE_REPORT,
    "build_wide_relation": BUILD_WIDE_RELATION,
    "fd_violations": FD_VIOLATIONS,
    "build_baskets": BUILD_BASKETS,
    "frequent_items": FREQUENT_ITEMS,
    "frequent_pairs": FREQUENT_PAIRS,
    "frequent_triples": FREQUENT_TRIPLES,
    "kmeans_assign": KMEANS_ASSIGN,
    "fd_holds": FD_HOLDS,
}
