"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""

_FOLDED = """
folded as (
    select doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
)"""

EXACT_COPIES = f"""
with {_FOLDED}
select doc_id,
       max(doc_id) over (partition by text) as keep_id,
       count(*) over (partition by text) as group_size,
       row_number() over (partition by text order by doc_id desc nulls last) = 1 as kept,
       sha256(text) as text_sha256
from folded
"""

NEAR_COPY_GROUPS = rf"""
with recursive {_FOLDED},
split as (select doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') as words from folded),
placed as (select doc_id, len(words) as n_words, unnest(words) as word, unnest(range(len(words))) as place from split),
shingles as (
    select distinct doc_id, shingle
    from (
        select doc_id, n_words, place,
               string_agg(word, ' ') over (
                   partition by doc_id order by place rows between current row and 4 following
               ) as shingle
        from placed
    )
    where place = 0 or place + 5 <= n_words
),
sizes as (select doc_id, count(shingle) as n_shingles from folded left join shingles using (doc_id) group by doc_id),
overlapping as (
    select a.doc_id as one, b.doc_id as other, count(*) as shared
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id != b.doc_id
    group by a.doc_id, b.doc_id
),
links as (
    select one, other
    from overlapping join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
),
reached (doc_id, origin) as (
    select doc_id, doc_id from sizes
    union
    select other, origin from reached join links on one = doc_id where origin < other
)
select doc_id, n_shingles, min(origin) as component_id
from sizes join reached using (doc_id)
group by doc_id, n_shingles
"""

COLLOCATIONS = r"""
with pieces as (
    select coalesce(lang, 'und') as lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) as piece
    from documents
),
split as (select lang, regexp_extract_all(piece, '[^\x20\x09]+') as words from pieces),
starts as (select lang, unnest([words[place : place + 4] for place in range(1, len(words) + 1)]) as words from split),
totals as (select lang, count(*) as n from starts group by lang),
frequent as (
    select lang, words[1 : size] as words, count(*) as f
    from starts join range(1, 6) sizes(size) on size <= len(words)
    group by all having count(*) >= 100
),
candidates as (select *, array_to_string(words, ' ') as phrase from frequent where len(words) > 1),
kept as (
    select *, unnest(range(1, len(words))) as cut from candidates c
    where not exists (
        from candidates longer
        where longer.lang = c.lang and len(longer.words) > len(c.words) and longer.f >= c.f
          and contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
),
scored as (
    select lang, phrase, c.f as a, head.f as l, tail.f as r, n,
           (1000::hugeint * c.f * n // (head.f::hugeint * tail.f))::bigint as score
    from kept c join totals using (lang) join frequent head using (lang) join frequent tail using (lang)
    where head.words = c.words[1 : cut] and tail.words = c.words[cut + 1 :]
    qualify row_number() over (partition by lang, phrase order by score, cut) = 1
)
select lang, row_number() over (partition by lang order by score desc, a desc, phrase) as rank,
       phrase, a, l, r, n, score
from scored
qualify rank <= 2000
"""

CHAT_DIGESTS = r"""
with turns as (select conv_id, turn, coalesce(role, '') as role, coalesce(text, '') as text from conversations),
joined as (
    select conv_id, count(*) as n_turns,
           string_agg(role || chr(10) || text || chr(10), '' order by turn nulls last, role, text) as lines,
           string_agg(if(role = 'assistant', text, ''), '' order by turn nulls last, role, text) as loss,
           sum(len(regexp_extract_all(role, '[\\\n]'))) as escapes_in_roles
    from turns group by conv_id
)
select conv_id, n_turns, sha256(lines) as turns_sha256, length(loss) as loss_chars, sha256(loss) as loss_sha256,
       (length(lines) + n_turns * length('<|im_start|><|im_end|>') + len(regexp_extract_all(lines, '<\\*\|'))
           + escapes_in_roles)::bigint as formatted_chars,
       0::bigint as attachment_tokens
from joined
"""
