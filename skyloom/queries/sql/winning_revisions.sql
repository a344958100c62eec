-- uses: judged_revisions
select *, count(*) over (partition by hip) as n_revisions
from judged_revisions where is_valid
qualify row_number() over (partition by hip order by issued_at desc, revision_id desc) = 1
