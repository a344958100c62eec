select constellation, member_type, count(*) as n_rows, count(distinct seq) as n_distinct,
    min(seq) as min_seq, max(seq) as max_seq,
    list_min([n for n in range(1, count(*) + 1) if not list_contains(list(seq), n)])::int
        as first_missing
from book_entries group by constellation, member_type
having list(seq::bigint order by seq) != range(1, count(*) + 1)
