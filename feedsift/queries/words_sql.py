"""DuckDB reference SQL for the queries in `feedsift.queries.words`."""

from __future__ import annotations

from feedsift.queries.common_sql import (
    CLEANED_CTES,
    POST_TEXT,
    WHITESPACE_CHARS,
    WORD_CHARS,
    posexplode_sql,
    languages,
    lowercase_sql,
    concat_items_sql,
    texts,
)

_WORD_CLASS = "CASE left(tag, 1) WHEN 'J' THEN 'a' WHEN 'V' THEN 'v' WHEN 'R' THEN 'r' ELSE 'n' END"
_CLEANED_WORDS = f"""{CLEANED_CTES}, words AS {posexplode_sql("cleaned", "regexp_extract_all(v, '[^ ]+')")}"""


def _deletion_variants_sql(source: str, text_expr: str) -> str:
    """Build a subquery that expands `source` to one row per distinct `variant` of `text_expr` with up to two deletions."""
    deletions = (
        "unnest([s] || [s[:i - 1] || s[i + 1:] FOR i IN range(1, length(s) + 1)])"
    )
    return f"""(SELECT DISTINCT * EXCLUDE (s), {deletions} AS variant
        FROM (SELECT * REPLACE ({deletions} AS s) FROM (SELECT *, {text_expr} AS s FROM {source})))"""


def _matches(source: str) -> str:
    """Build the `matches` CTE, which selects the best dictionary term for each `item`.

    DuckDB computes edit distance in bytes, so this assumes an ASCII dictionary.
    """
    max_term_length = "(SELECT max(length(term)) FROM spell_terms)"
    matchable_items = f"(SELECT DISTINCT item FROM {source} WHERE length(item) <= {max_term_length} + 2)"
    return f"""matches AS (
        SELECT item, term, damerau_levenshtein(regexp_replace(item, '[^ -~]', '?', 'g'), term)::INT AS distance
        FROM (
            SELECT DISTINCT item, term, term_count
            FROM {_deletion_variants_sql(matchable_items, "item")} JOIN {_deletion_variants_sql("spell_terms", "term")} USING (variant))
        WHERE distance <= 2
        QUALIFY row_number() OVER (PARTITION BY item ORDER BY distance, term_count DESC, term) = 1)"""


SPELL_CORRECTED = f"""{_CLEANED_WORDS},
    neighbours AS (SELECT *, item || lead(item) OVER (PARTITION BY t ORDER BY pos) AS pair FROM words),
    {_matches("(SELECT item FROM neighbours UNION SELECT pair FROM neighbours)")},
    splits AS (
        SELECT item, a.term || ' ' || b.term AS split
        FROM (SELECT item, unnest(range(1, length(item))) AS cut FROM (SELECT DISTINCT item FROM words))
        JOIN spell_terms a ON a.term = item[:cut] JOIN spell_terms b ON b.term = item[cut + 1:]
        QUALIFY row_number() OVER (PARTITION BY item ORDER BY a.term_count::HUGEINT * b.term_count DESC, cut) = 1),
    singles AS (
        SELECT t, pos, pair, coalesce(distance, 3) > 1 AND split IS NOT NULL AS is_split,
            CASE WHEN is_split THEN split ELSE coalesce(term, item) END AS alone,
            CASE WHEN is_split THEN 1 ELSE coalesce(distance, 3) END AS cost
        FROM neighbours LEFT JOIN matches USING (item) LEFT JOIN splits USING (item)),
    cheaper AS (
        SELECT t, pos, term FROM singles LEFT JOIN matches ON item = pair
        QUALIFY distance + 1 < cost + lead(cost) OVER (PARTITION BY t ORDER BY pos)),
    merges AS (
        FROM (SELECT *, pos - row_number() OVER (PARTITION BY t ORDER BY pos) AS streak FROM cheaper)
        QUALIFY row_number() OVER (PARTITION BY t, streak ORDER BY pos) % 2 = 1),
    mended AS (
        SELECT t, pos, coalesce(term, alone) AS item FROM singles s LEFT JOIN merges USING (t, pos)
        WHERE NOT EXISTS (FROM merges m WHERE m.t = s.t AND m.pos = s.pos - 1)),
    spelled AS {concat_items_sql("cleaned", "mended")}"""


def _tokens_cte(source: str) -> str:
    contraction_pattern = "^(.+?)([nN]''[tT]|''[sSdDmM]|''[rRvV][eE]|''[lL][lL])$"
    tokens_expr = f"""flatten([
        CASE WHEN regexp_matches(w, '{contraction_pattern}')
            THEN [regexp_extract(w, '{contraction_pattern}', 1), regexp_extract(w, '{contraction_pattern}', 2)]
        ELSE [w] END
        FOR w IN regexp_extract_all(v, '[{WORD_CHARS}]+(?:[''-][{WORD_CHARS}]+)*|[^{WHITESPACE_CHARS}]')])"""
    return f"token_rows AS {posexplode_sql(source, tokens_expr)}"


def _pos_tags_cte(source: str) -> str:
    return rf"""{_tokens_cte(source)},
        base_tags AS (
            SELECT t, pos, item, coalesce(tag, CASE
                WHEN NOT regexp_matches(low, '[\p{{L}}\p{{N}}]') THEN 'SYM'
                WHEN NOT regexp_matches(low, '\p{{L}}') THEN 'CD'
                WHEN low LIKE '%ing' THEN 'VBG' WHEN low LIKE '%ed' THEN 'VBD' WHEN low LIKE '%ly' THEN 'RB'
                WHEN low LIKE '%est' THEN 'JJS' WHEN regexp_matches(low, '(ous|ful|ive)$') THEN 'JJ'
                WHEN low LIKE '%s' THEN 'NNS' ELSE 'NN' END) AS base
            FROM (SELECT *, {lowercase_sql("item")} AS low FROM token_rows) LEFT JOIN pos_lexicon ON word = low),
        tagged AS (
            SELECT t, pos, item, CASE
                WHEN base = 'NN' AND previous IN ('TO', 'MD') THEN 'VB'
                WHEN base = 'VB' AND previous IN ('DT', 'PRP$') THEN 'NN' ELSE base END AS tag,
                {_WORD_CLASS} AS pos_class
            FROM (SELECT *, lag(base) OVER (PARTITION BY t ORDER BY pos) AS previous FROM base_tags))"""


def lemmatized_cte(source: str) -> str:
    """Build the `lemmatized` CTE and its dependencies. The texts in `source` must already be lowercase."""
    lemmas = "(SELECT t, pos, coalesce(lemma, item) AS item FROM tagged LEFT JOIN best_lemmas USING (item, pos_class))"
    return f"""{_pos_tags_cte(source)},
        changes(pos_class, ending, replacement) AS (VALUES
            ('n', 's', ''), ('n', 'ses', 's'), ('n', 'ves', 'f'), ('n', 'xes', 'x'), ('n', 'zes', 'z'),
            ('n', 'ches', 'ch'), ('n', 'shes', 'sh'), ('n', 'men', 'man'), ('n', 'ies', 'y'),
            ('v', 's', ''), ('v', 'ies', 'y'), ('v', 'es', 'e'), ('v', 'es', ''), ('v', 'ed', 'e'), ('v', 'ed', ''),
            ('v', 'ing', 'e'), ('v', 'ing', ''),
            ('a', 'er', 'e'), ('a', 'er', ''), ('a', 'est', 'e'), ('a', 'est', '')),
        forms AS (SELECT DISTINCT item, pos_class FROM tagged),
        irregular AS (SELECT word AS item, pos_class, lemma FROM lemma_lexicon WHERE lemma IS NOT NULL),
        regular AS (
            FROM (
                SELECT item, pos_class, item AS word FROM forms
                UNION SELECT item, pos_class, left(item, length(item) - length(ending)) || replacement
                FROM forms JOIN changes USING (pos_class) WHERE ends_with(item, ending))
            SEMI JOIN (FROM lemma_lexicon WHERE lemma IS NULL) USING (word, pos_class)
            ANTI JOIN irregular USING (item, pos_class)),
        best_lemmas AS (
            FROM (FROM irregular UNION FROM regular)
            QUALIFY row_number() OVER (PARTITION BY item, pos_class ORDER BY length(lemma), lemma) = 1),
        lemmatized AS {concat_items_sql(source, lemmas)}"""


DELETION_INDEX = f"""
    SELECT variant, term, (length(left(term, 7)) - length(variant))::INT AS deletes, term_count
    FROM {_deletion_variants_sql("spell_terms", "left(term, 7)")}"""

SUGGESTIONS = f"""
    WITH {texts()}, {_CLEANED_WORDS},
    unlisted AS (
        SELECT item, count(*) AS occurrences FROM posts JOIN words ON t = md5({POST_TEXT})
        WHERE item NOT IN (SELECT term FROM spell_terms) GROUP BY item),
    {_matches("unlisted")}
    SELECT item AS word, occurrences, term AS suggestion, distance FROM unlisted LEFT JOIN matches USING (item)"""

CORRECTED_TEXTS = f"""
    WITH {texts()}, {SPELL_CORRECTED}
    SELECT seq, v AS corrected FROM posts JOIN spelled ON t = md5({POST_TEXT})"""

MERGED_DICTIONARY = f"""
    WITH {texts()}, {languages()}, {_CLEANED_WORDS},
    frequent AS (
        SELECT item AS term, count(*) AS n FROM posts JOIN words ON t = md5({POST_TEXT}) JOIN languages USING (t)
        WHERE lang = 'en' GROUP BY item HAVING n >= 5)
    SELECT term, coalesce(s.term_count, 0) + coalesce(n, 0) AS term_count, s.term_count IS NULL AS is_new
    FROM spell_terms s FULL JOIN frequent USING (term)"""

TOKENS = f"""
    WITH {texts()}, {_tokens_cte("texts")}
    SELECT seq, pos::INT AS pos, item AS token FROM posts JOIN token_rows ON t = md5({POST_TEXT})"""

TAGGED_TOKENS = f"""
    WITH {texts()}, {_pos_tags_cte("texts")}
    SELECT seq, pos::INT AS pos, item AS token, tag, pos_class FROM posts JOIN tagged ON t = md5({POST_TEXT})"""

WORD_CLASSES = f"""
    SELECT sample_id, pos, token.word AS word, token.tag AS tag, {_WORD_CLASS} AS pos_class
    FROM (SELECT sample_id, unnest(tokens) AS token, (generate_subscripts(tokens, 1) - 1)::INT AS pos
    FROM labelled_texts)"""

LEMMAS = f"""
    WITH {texts()}, lower_case AS (SELECT t, {lowercase_sql("v")} AS v FROM texts), {lemmatized_cte("lower_case")}
    SELECT seq, v AS lemmas FROM posts JOIN lemmatized ON t = md5({POST_TEXT})"""
