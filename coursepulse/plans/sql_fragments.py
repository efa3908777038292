"""SQL fragments (DuckDB dialect) shared by the reference statements of the queries."""

# Tokens of a blob's upper-case hex text: a valid UTF-8 sequence, the longest valid prefix of
# one (a maximal invalid subpart), or any other single byte.
_UTF8_TOKEN = (
    "[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?"
    "|F48[0-9A-F](?:[89AB][0-9A-F])?"
    "|[0-9A-F]{2}"
)


def utf8_replace(blob: str) -> str:
    """Decode a blob as UTF-8, each maximal invalid subpart becoming U+FFFD."""
    slow = (
        f"array_to_string(list_transform(regexp_extract_all(hex({blob}), '{_UTF8_TOKEN}'), lambda t: "
        "CASE WHEN length(t) = 2 AND t < '80' THEN chr(('0x' || t)::INTEGER) "
        "ELSE coalesce(try(decode(from_hex(t))), chr(65533)) END), '')"
    )
    return f"coalesce(try(decode({blob})), {slow})"


def java_split(s: str, c: str) -> str:
    """Split on one character, keeping leading and inner empty pieces and dropping trailing ones."""
    return (
        f"(CASE WHEN {s} = '' THEN [''] WHEN rtrim({s}, {c}) = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({s}, {c}), {c}) END)"
    )


def interval_start(ts: str, seconds: int) -> str:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    return f"to_timestamp(floor(epoch({ts}) / {seconds}) * {seconds})"


def hash_split(source: str, keys: list[str], seed: int, fraction: float, strata: list[str] | None = None) -> str:
    """``source`` with ``is_test``: the seeded MD5 bucket split of the Spark jobs.

    Rows hash into 4,096 buckets; per stratum, the lowest buckets whose running count comes
    closest to ``fraction`` of the rows form the test set (ties: fewer buckets).
    """
    strata = strata or []
    text = "concat_ws(':', '{}', {})".format(
        seed, ", ".join(f"coalesce(CAST({k} AS VARCHAR), '\\N')" for k in keys))
    part = ", ".join(strata)
    by = f"PARTITION BY {part}" if strata else ""
    join_on = " AND ".join(f"h.{s} IS NOT DISTINCT FROM c.{s}" for s in strata) or "TRUE"
    group = ", ".join(strata + ["bucket"])
    sel = ", ".join(strata)
    sel_comma = sel + ", " if strata else ""
    return f"""
(WITH hashed AS (
  SELECT *, ('0x' || substr(md5({text}), 1, 8))::BIGINT >> 20 AS bucket FROM ({source})
),
hist AS (
  SELECT {sel_comma}bucket, count(*) AS n,
         sum(count(*)) OVER ({by} ORDER BY bucket) AS running,
         sum(count(*)) OVER ({by}) AS total
  FROM hashed GROUP BY {group}
),
candidates AS (
  SELECT {sel_comma}0 AS cutoff, {fraction}::DOUBLE * max(total) AS gap FROM hist {"GROUP BY " + sel if strata else ""}
  UNION ALL
  SELECT {sel_comma}bucket + 1 AS cutoff, abs(running - {fraction}::DOUBLE * total) AS gap FROM hist
),
cut AS (
  SELECT {sel_comma}arg_min(cutoff, (gap, cutoff)) AS cutoff FROM candidates {"GROUP BY " + sel if strata else ""}
)
SELECT h.* EXCLUDE (bucket), h.bucket < c.cutoff AS is_test FROM hashed h JOIN cut c ON {join_on})
"""
