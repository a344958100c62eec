-- uses: member_mart
with pinned as (select distinct baily from pinned_facts where kind = 'unplaced' and baily is not null)
select baily, 'unexpectedly_unplaced' as problem
from member_mart anti join pinned using (baily) where not is_placed
union all
select baily, 'pinned_but_placed' from member_mart join pinned using (baily) where is_placed
union all
select baily, 'pinned_but_missing' from pinned anti join member_mart using (baily)
union all
select baily, 'no_reason' from member_mart where not is_placed and nullif(placement_note, '') is null
