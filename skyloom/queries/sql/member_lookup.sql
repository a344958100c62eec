-- uses: member_mart
select baily, name, caption, latin, vmag, ra_deg, dec_deg
from member_mart where constellation = 'Kawubeba' and member_type = 'figure' and seq = 8
