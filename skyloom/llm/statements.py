"""Reference DuckDB SQL used in tests to validate the results of two of the queries."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
with recursive spelled as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents
), placed as (
    select doc_id, len(words) as n, unnest(words) as word, generate_subscripts(words, 1) as place
    from spelled
), shingles as materialized (
    select distinct doc_id, concat_ws(' ', word, lead(word) over w, lead(word, 2) over w) as shingle
    from placed
    window w as (partition by doc_id order by place)
    qualify row_number() over w <= greatest(n - 2, 1)
), sizes as (
    select doc_id, count(shingle) as n_shingles
    from documents left join shingles using (doc_id)
    group by doc_id
), links as materialized (
    select a, b
    from (
        select x.doc_id as a, y.doc_id as b, count(*) as n_shared
        from shingles x join shingles y using (shingle)
        group by all
    ) join sizes p on p.doc_id = a join sizes q on q.doc_id = b
    where 100 * n_shared >= 85 * (p.n_shingles + q.n_shingles - n_shared)
), reached as (
    select doc_id, doc_id as other from documents
    union
    select doc_id, b from reached join links on a = other
)
select doc_id, n_shingles, min(other) as component_id, doc_id = min(other) as kept
from sizes join reached using (doc_id)
group by doc_id, n_shingles
"""

ARCHIVED_PAGES_SQL = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes,
        unhex(sha1(coalesce(html, '')))::bit::varchar as bits,
        nullif(max(page_id) over (partition by coalesce(html, '')), page_id) as refers_to
    from pages
)
select page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, place, 5))::int]
        for place in range(1, 160, 5)], '') as payload_digest,
    if(refers_to is null, 'response', 'revisit') as record_type, refers_to
from payloads
"""
