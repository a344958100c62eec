-- uses: winning_revisions
select hip, revision_id, issued_at, is_withdrawn, ra_deg, dec_deg, plx_mas, vmag, n_revisions
from winning_revisions
