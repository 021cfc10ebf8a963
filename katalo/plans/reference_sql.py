"""Shared fragments of the DuckDB reference SQL that the tests compare the jobs with.

The fragments read the input tables as views named after them and restate,
in DuckDB's dialect, the rules each job documents.
"""

# Remove characters U+0000..U+0020 from both ends of {x}.
STRIP = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

# A strict decimal integer: optional sign and ASCII digits only.
STRICT_INT = r"regexp_matches({x}, '^[+-]?[0-9]+$')"

# Split a line on tab with trailing empty fields dropped (an all-separator line has none).
CATEGORY_FIELDS = (
    "CASE WHEN line IS NULL THEN NULL WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, chr(9)), chr(9)) END"
)

# The applied patterns of a skip list, numbered in apply order: blanks skipped, repeats once.
APPLIED_PATTERNS = """
SELECT pattern, row_number() OVER (ORDER BY line_no) AS k
FROM (SELECT pattern, min(line_no) AS line_no FROM skip_patterns
      WHERE list_name = '{name}' AND pattern <> '' GROUP BY pattern)
"""

# Unicode full lowercasing as Spark (Java) does it: U+0130 becomes i + combining dot above, and a
# capital sigma ending a word becomes final sigma. DuckDB's lower() applies neither rule by itself.
JAVA_LOWER = (
    r"lower(regexp_replace(replace({x}, 'İ', 'i' || chr(775)), "
    r"'([\p{{Lu}}\p{{Ll}}\p{{Lt}}]\p{{Mn}}*)Σ([^\p{{Lu}}\p{{Ll}}\p{{Lt}}]|$)', '\1ς\2', 'g'))"
)

# The segmentation rule as one RE2 pattern: dictionary words longest first, then Han, then L/M/N runs.
# It is bound once as a variable so DuckDB compiles it once, not per row.
SEGMENT_PATTERN = r"""
SET VARIABLE segpat = (SELECT coalesce(string_agg(regexp_replace(word, '([\\^$.|?*+()\[\]{}])', '\\\1', 'g'), '|'
                           ORDER BY length(word) DESC, word) || '|', '')
       || '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}]+' AS pat
FROM (SELECT DISTINCT word FROM seg_dictionary WHERE word <> ''));
"""

PLAIN_SEGMENT_PATTERN = r"SET VARIABLE segpat = '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}]+';"


def scrub_cte(name: str, source: str, key: str, text: str, replacement: str, extra: str = "") -> str:
    """A recursive CTE ``{name}({key}, s, k{extra})`` applying the skip list ``applied`` in order."""
    cols = f"{key}, s, k{', ' + extra if extra else ''}"
    extra_sel = f", {extra}" if extra else ""
    extra_c = "".join(f", c.{e.strip()}" for e in extra.split(",")) if extra else ""
    return f"""{name}({cols}) AS (
  SELECT {key}, {text}, 0{extra_sel} FROM {source}
  UNION ALL
  SELECT c.{key}, regexp_replace(c.s, a.pattern, '{replacement}', 'g'), c.k + 1{extra_c}
  FROM {name} c JOIN applied a ON a.k = c.k + 1
)"""


# Accepted shop lines with their cleaned labels (lowercased, stripped, 'decor' matches -> one space).
SHOP_LINES_CTES = (
    "applied AS (" + APPLIED_PATTERNS.format(name="decor") + "),\n"
    "fl AS (SELECT line_id, " + CATEGORY_FIELDS + " AS f FROM category_lines WHERE line IS NOT NULL),\n"
    "acc AS (SELECT line_id, f[1] AS category, f[2] AS parent, TRY_CAST(f[3] AS INTEGER) AS shop_id, "
    + STRIP.format(x=JAVA_LOWER.format(x="f[4]")) + " AS s0 FROM fl WHERE len(f) = 4 AND " + STRICT_INT.format(x="f[3]")
    + "),\nacc2 AS (SELECT * FROM acc WHERE shop_id IS NOT NULL),\n"
    + scrub_cte("cl", "acc2", "line_id", "s0", " ", "shop_id, category, parent")
    + ",\nshop_lines AS (SELECT line_id, shop_id, category, parent, s AS label FROM cl "
    "WHERE k = (SELECT count(*) FROM applied)),\n"
    "seg AS (SELECT line_id, shop_id, category, parent, label, "
    "regexp_extract_all(label, getvariable('segpat')) AS tokens FROM shop_lines)"
)
