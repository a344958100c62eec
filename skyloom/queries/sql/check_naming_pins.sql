-- uses: member_mart
with pinned as (
    select distinct baily from pinned_facts where kind = 'name_gap' and baily is not null
), gaps as (
    select baily from member_mart where proper_name is null and hip in (select hip from star_names)
)
select baily, 'unexpected_gap' as problem from gaps anti join pinned using (baily)
union all
select baily, 'stale_pin' from pinned anti join gaps using (baily)
