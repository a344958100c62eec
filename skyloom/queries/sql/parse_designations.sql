with names as (
    select distinct proper_name, designation, bayer_id, '^([0-9]+)[\t-\r ]+(\w{3})' as numbered
    from star_names
), labelled as (
    select *,
        if(regexp_matches(bayer_id, numbered), bayer_id, replace(designation, '* ', '')) as flam
    from names
)
select proper_name,
    nullif(regexp_extract(designation, '^HR +([0-9]{1,18}) *$', 1), '')::bigint as hr_stated,
    (
        select arg_min(abbr, greek_seq) from greek_letters
        where letter = bayer_id[1] or lower(abbr) = lower(bayer_id[1:3])
    ) as bayer_abbr,
    nullif(regexp_extract(regexp_extract(bayer_id, '^[^\t-\r ]*'), '[0-9]$'), '') as bayer_sup,
    nullif(regexp_extract(bayer_id, '^[^\t-\r ]+[\t-\r ]+(\w{3})', 1), '') as bayer_cst,
    nullif(regexp_extract(flam, numbered, 1), '') as flam_number,
    nullif(regexp_extract(flam, numbered, 2), '') as flam_cst
from labelled
