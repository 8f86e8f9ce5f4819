"""Brute-force DuckDB reference SQL for three of the corpus queries. Ids must be unique and non-null."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWERED = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"[^\x20\x09-\x0D]+"
_TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _ngrams_sql(
    table: str, key: str, text_expr: str, pattern: str, ngram_size: int
) -> str:
    """Build SQL that returns one row per `word` of each text.

    Each row includes the word's position (`place`), the text's word count (`n_words`) and the n-gram of up to
    `ngram_size` words starting at that position (`run`).
    """
    lead_exprs = ", ".join(
        f"lead(word, {offset}) over in_text" for offset in range(ngram_size)
    )
    return f"""
        select *, concat_ws(' ', {lead_exprs}) as run
        from (
            select {key}, unnest(words) as word, unnest(range(len(words))) as place, len(words) as n_words
            from (select {key}, regexp_extract_all({text_expr}, '{pattern}') as words from {table})
        )
        window in_text as (partition by {key} order by place)
    """


NEAR_DUPLICATE_GROUPS = f"""
with recursive shingles as materialized (
    select distinct doc_id, run from ({_ngrams_sql("documents", "doc_id", _LOWERED, _WORD, 5)})
    where place <= greatest(n_words - 5, 0)
), sizes as materialized (
    select doc_id, count(*) as n_shingles from shingles group by doc_id
), shared as (
    select one.doc_id, other.doc_id as other_id, count(*) as n_shared
    from shingles one join shingles other on one.run = other.run and one.doc_id != other.doc_id
    group by all
), links as materialized (
    select shared.doc_id, other_id
    from shared join sizes one using (doc_id) join sizes other on other.doc_id = other_id
    where 100 * n_shared >= 75 * (one.n_shingles + other.n_shingles - n_shared)
), reached(doc_id, other_id) as (
    select doc_id, doc_id from documents
    union
    select reached.doc_id, links.other_id from reached join links on links.doc_id = reached.other_id
)
select doc_id, coalesce(any_value(n_shingles), 0) as n_shingles, min(other_id) as component_id,
    doc_id = min(other_id) as kept
from reached left join sizes using (doc_id)
group by doc_id
"""

HOST_QUALITY_VERDICTS = f"""
with repeated as (
    select doc_id, place from ({_ngrams_sql("documents", "doc_id", _TEXT, _WORD, 8)})
    where place <= n_words - 8
    qualify count(*) over (partition by doc_id, run) > 1
), covered as (
    select doc_id, count(distinct place) as n_repeat_words
    from (select doc_id, unnest(range(place, place + 8)) as place from repeated)
    group by doc_id
), texts as (
    select doc_id, source, {_TEXT} as body, regexp_extract_all(body, '{_WORD}') as words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '{_WORD}')) as lines
    from documents
), signals as materialized (
    select doc_id, source as host, len(words) as n_words,
        length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) as word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols,
        len(lines) - len(list_distinct(lines)) as n_dup_lines,
        coalesce(covered.n_repeat_words, 0) as n_repeats,
        n_words < 20 or 100 * n_repeats > 30 * n_words as base_failed,
        base_failed or 100 * n_symbols > 10 * n_words or 100 * n_dup_lines > 30 * len(lines)
            or word_chars not between 2 * n_words and 15 * n_words as failed
    from texts left join covered using (doc_id)
), hosts as (
    select host, count(*)::double as size, count_if(failed)::double as failures
    from signals where host is not null group by host
), moments as (
    select sum(size) as docs, sum(failures) / docs as mean, mean * (1 - mean) as spread,
        spread * (docs - sum(size * size) / docs - (count(*) - 1)) as scale,
        sum(failures * failures / size) - docs * mean * mean - spread * (count(*) - 1) as excess
    from hosts
), rates as (
    select host, if(scale > 0 and excess > 0, least(greatest(scale / excess - 1, 1), docs), docs) as strength,
        (failures + mean * strength) / (size + strength) as rate
    from hosts, moments
)
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeats as n_repeat_words, base_failed,
    not base_failed and coalesce(rate <= 0.5, true) as kept, host, rate as host_failure_rate,
    coalesce(rate > 0.5, false) as host_rejected
from signals left join rates using (host)
"""

BENCHMARK_CONTAMINATION = f"""
with postings as materialized (
    {_ngrams_sql("documents", "doc_id", _LOWERED, _TERM, 10)}
), phrases as materialized (
    select distinct item_id, word, run as phrase, least(n_words, 10) as width
    from ({_ngrams_sql("benchmark", "item_id", _LOWERED, _TERM, 10)})
    where place <= greatest(n_words - 10, 0)
), quotes as materialized (
    select doc_id, item_id, place, width from postings join phrases on run = phrase
    union
    select doc_id, item_id, place, width from postings join phrases using (word)
    where width < 10 and starts_with(run, phrase || ' ')
), hits as (
    select doc_id, count(distinct place) as n_hit, list_sort(list(distinct item_id::varchar)) as items
    from (select doc_id, item_id, unnest(range(place, place + width)) as place from quotes)
    group by doc_id
), slots as materialized (
    select distinct phrase, width, unnest(string_split(phrase, ' ')) as word, unnest(range(width)) as slot from phrases
), rarest as (
    select phrase, word, slot
    from slots left join (select word, count(*) as uses from postings group by word) using (word)
    qualify row_number() over (partition by phrase order by uses nulls first, slot) = 1
), expected as materialized (
    select doc_id, phrase, width, slots.word, slots.slot, place - rarest.slot as start,
        unnest(range(start + slots.slot - 2, start + slots.slot + 3)) as near_place
    from rarest join postings using (word) join slots using (phrase)
), close_matches as (
    select expected.doc_id, phrase from expected join postings using (doc_id, word) where place = near_place
    group by expected.doc_id, phrase, start, width having count(distinct slot) = width
), near_items as (
    select doc_id, count(distinct item_id) as n_near_items
    from (select doc_id, item_id from close_matches join phrases using (phrase))
    anti join quotes using (doc_id, item_id)
    group by doc_id
)
select doc_id, len(regexp_extract_all({_LOWERED}, '{_TERM}')) as n_words, coalesce(hits.n_hit, 0) as n_hit,
    coalesce(len(items), 0) as n_items, sha256(coalesce(array_to_string(items, ','), '')) as items_sha256,
    hits.n_hit is not null as contaminated, coalesce(near_items.n_near_items, 0) as n_near_items
from documents left join hits using (doc_id) left join near_items using (doc_id)
"""
