"""Brute-force DuckDB reference queries for the corpus jobs that have exact results. Ids must be unique."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LINES_CTE = """
numbered AS (
    SELECT doc_id, source, digest, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) - 1 AS line_no
    FROM (SELECT *, md5(text) AS digest FROM documents)
)"""
_WORD_POSITIONS_CTE = """
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)"""
_REACHABLE_CTE = """
reached(id, other) AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
components AS (SELECT id, min(other) AS smallest FROM reached GROUP BY id)"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
      AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
),{_REACHABLE_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
       coalesce(smallest, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           {_WORDS.format("translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')")} AS words
    FROM documents
),{_WORD_POSITIONS_CTE},
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER five = 5
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),{_REACHABLE_CTE}
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
       coalesce(smallest, doc_id) AS component_id, component_id = doc_id AS kept
FROM documents LEFT JOIN components ON id = doc_id
"""

QUALITY_VERDICTS = rf"""
WITH {_LINES_CTE},
lines AS (
    SELECT *, len({_WORDS.format("line")}) AS words,
           {_WORDS.format(r"regexp_replace(regexp_replace(lower(line), '\pP+', '', 'g'), '[0-9]+', '0', 'g')")} AS plain
    FROM numbered WHERE words > 0
),
hosts AS (SELECT source, count(DISTINCT [text]) AS texts FROM documents GROUP BY source),
judged AS (
    SELECT lines.*, if(len(plain) > 1, 4, greatest(4, 0.005 * texts)) AS allowed,
           count(DISTINCT digest) OVER (PARTITION BY lines.source, plain) > allowed AS frequent
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated, count(*) FILTER (frequent) AS removed,
           sum(words) FILTER (frequent) AS lost
    FROM judged GROUP BY doc_id
),
texts AS (SELECT doc_id, {_WORDS.format("coalesce(text, '')")} AS words FROM documents),{_WORD_POSITIONS_CTE},
windows AS (
    SELECT doc_id, place AS start, list(word) OVER ahead AS three FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY len(three) = 3
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
           len(regexp_extract_all(array_to_string(words, ''), '[#*$%&|<>]')) AS n_symbols,
           coalesce(repeated, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           coalesce(n_words - lost < 50 OR 2 * lost > n_words, false) AS depleted,
           coalesce(removed, 0) AS n_removed_lines, coalesce(lost, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN by_line USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT depleted AS kept, depleted, n_removed_lines, n_removed_words
FROM measured
"""

TEXTS_WITHOUT_REPEATED_RUNS = f"""
WITH {_LINES_CTE},
lines AS (
    SELECT doc_id, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
           len({_WORDS.format("line")}) AS words
    FROM numbered WHERE content <> ''
),
runs AS (
    SELECT doc_id, line_no, max(line_no) OVER three AS last_line, list(content) OVER three AS run FROM lines
    WINDOW three AS (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY len(run) = 3
    UNION ALL
    SELECT doc_id, line_no, max(line_no) OVER two, list(content) OVER two AS run FROM lines
    WINDOW two AS (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING)
    QUALIFY len(run) = 2 AND sum(words) OVER two > 50
    UNION ALL
    SELECT doc_id, line_no, line_no, [content] FROM lines WHERE words > 50
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(line_no, last_line + 1)) AS line_no, true AS gone
    FROM (FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, line_no) > 1)
),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '') AS rest,
           list(line_no::INTEGER ORDER BY line_no) FILTER (gone) AS numbers
    FROM numbered LEFT JOIN removed USING (doc_id, line_no) GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(numbers, []) AS removed_lines,
       numbers IS NOT NULL AND len({_WORDS.format("rest")}) = 0 AS emptied
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

AUDITED_CHATS = r"""
WITH turns AS (
    SELECT conv_id, row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, text NULLS FIRST) AS place,
           coalesce(role, '') AS speaker, coalesce(text, '') AS said, '<|im_start|>' || speaker || chr(10) AS head,
           regexp_replace(said, '<(\\*\|)', '<\\\1', 'g') AS body, head || body || '<|im_end|>' || chr(10) AS block
    FROM conversations
),
placed AS (
    SELECT *, sum(length(block)) OVER (PARTITION BY conv_id ORDER BY place) - length(block) + length(head) AS start
    FROM turns
),
joined AS (
    SELECT conv_id, count(*) AS n_turns, string_agg(block, '' ORDER BY place) AS formatted,
           string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY place) AS spoken,
           coalesce(string_agg(said, '' ORDER BY place) FILTER (speaker = 'assistant'), '') AS trained,
           list({start: start::BIGINT, length: length(body)} ORDER BY place) FILTER (speaker = 'assistant') AS spans
    FROM placed GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256,
       length(formatted) AS formatted_chars, formatted, coalesce(spans, []) AS loss_spans
FROM joined
"""
