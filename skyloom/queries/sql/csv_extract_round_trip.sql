select baily, nullif(constellation, '') as constellation, nullif(member_type, '') as member_type,
    seq, nullif(latin, '') as latin, nullif(english, '') as english, nullif(caption, '') as caption
from book_entries
