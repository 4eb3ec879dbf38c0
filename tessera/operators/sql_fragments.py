"""Shared pieces of the DuckDB reference SQL: CTEs over views named like the tables.

The reference SQL states each job's rules in plain SQL; each query's SQL is a
constant beside its Spark code, built from these pieces. Tests run it with
DuckDB on small folders and compare row for row; the jobs never use it.
"""

from __future__ import annotations


def replies_cte(table: str, p: str = "") -> str:
    """CTEs {p}r (distinct replies), {p}st (reply status), {p}el (marks elements of valid replies)."""
    return f"""
{p}r as (select distinct * from {table}),
{p}js as (select reply_id, try_cast(body as json) as j from {p}r where body is not null),
{p}shaped as (select reply_id, j from {p}js
           where j is not null and json_type(j) = 'OBJECT' and json_type(j, '$.marks') = 'ARRAY'),
{p}el0 as (select s.reply_id, cast(e.key as integer) + 1 as pos, e.type as etype, e.value as m
        from {p}shaped s, json_each(s.j, '$.marks') e),
{p}badel as (select distinct reply_id from {p}el0
          where etype <> 'OBJECT' or exists (select 1 from json_each({p}el0.m) f where f.type <> 'VARCHAR')),
{p}st as (select r.reply_id, r.cycle_id, r.request_gtin, r.received_at, r.error,
              case when r.body is null then 'transport_error'
                   when s.reply_id is null or b.reply_id is not null then 'bad_json' else 'ok' end as status
       from {p}r r left join {p}shaped s on s.reply_id = r.reply_id left join {p}badel b on b.reply_id = r.reply_id),
{p}el as (select st.reply_id, st.cycle_id, st.request_gtin, st.received_at, e.pos, e.m,
              json_extract_string(e.m, '$.code') as code, json_extract_string(e.m, '$.result') as result,
              json_exists(e.m, '$.code') as has_code, json_exists(e.m, '$.result') as has_result
       from {p}el0 e join {p}st st on st.reply_id = e.reply_id where st.status = 'ok')"""


LAYOUT_PATTERN = r"01(\p{Nd}{14})21([^\n]{6})([^\n])93([^\n]{4})"


def decode_cte(src: str, p: str = "") -> str:
    """CTE {p}dec: rows of ``src`` with reason and decoded parts."""
    return f"""
{p}dec0 as (select *, try(from_base64(code)) as raw from {src}),
{p}dec1 as (select *, coalesce(try(to_base64(raw)) = code, false) as canon, try(decode(raw)) as txt from {p}dec0),
{p}dec as (select *,
  case when code is null then 'missing_field'
       when raw is null or not canon then 'bad_base64'
       when txt is null then 'bad_utf8'
       when not regexp_full_match(txt, '{LAYOUT_PATTERN}') then 'bad_layout' end as reason,
  regexp_extract(txt, '^{LAYOUT_PATTERN}$', 1) as gtin,
  regexp_extract(txt, '^{LAYOUT_PATTERN}$', 2) as serial,
  regexp_extract(txt, '^{LAYOUT_PATTERN}$', 4) as crypto
  from {p}dec1)"""


ACCEPTED_ACKS = "with " + replies_cte("upload_replies") + """,
acc as (select * from el where has_code and has_result and result = 'ok'),""" + decode_cte("acc") + """,
ledger as (select distinct code_id, good_id, serial, crypto from codes where good_id is not null),
rd as (select d.*, g.good_id from dec d left join goods g on g.gtin = d.gtin)
"""


MARK_LINES = """
with lines as (select distinct * from mark_lines),""" + decode_cte("lines") + """,
cl as (select d.*, g.good_id,
  case when d.reason is not null then d.reason when g.good_id is null then 'unknown_gtin' else 'loaded' end as outcome
  from dec d left join goods g on g.gtin = d.gtin)
"""


ISSUE_DECODED = "with " + replies_cte("issue_replies", "i_") + ", i_p as (select * from i_el)," + decode_cte("i_p", "i_") + """,
i_out as (select d.reply_id, d.cycle_id, d.request_gtin, d.received_at, d.pos, d.code, d.serial, d.crypto, g.good_id,
  case when d.reason is not null then d.reason when g.good_id is null then 'unknown_gtin' else 'appended' end as outcome
  from i_dec d left join goods g on g.gtin = d.gtin)"""


UPLOAD_DECODED = replies_cte("upload_replies", "u_") + """,
u_acc as (select * from u_el where has_code and has_result and result = 'ok'),""" + decode_cte("u_acc", "u_") + """,
u_ledger as (select distinct code_id, good_id, serial, crypto, sended_to_gate from codes where good_id is not null),
u_rd as (select d.*, g.good_id from u_dec d left join goods g on g.gtin = d.gtin),
u_match as (select rd.reply_id, rd.pos, rd.received_at, l.code_id, l.good_id, l.sended_to_gate
            from u_rd rd join u_ledger l on l.good_id = rd.good_id and l.serial = rd.serial and l.crypto = rd.crypto
            where rd.reason is null),
u_out as (
  select e.reply_id, e.cycle_id, e.request_gtin, e.pos,
    case when not (e.has_code and e.has_result) then 'missing_field'
         when e.result <> 'ok' then 'refused'
         when rd.reason is not null then rd.reason
         when rd.good_id is null then 'unknown_gtin'
         when not exists (select 1 from u_match m where m.reply_id = e.reply_id and m.pos = e.pos) then 'unmatched_ack'
         else 'accepted' end as outcome
  from u_el e left join u_rd rd on rd.reply_id = e.reply_id and rd.pos = e.pos)"""


ALL_ACK_MATCHES = replies_cte("upload_replies", "a_") + """,
a_all as (select * from a_el where has_code and has_result),""" + decode_cte("a_all", "a_") + """,
a_ledger as (select distinct code_id, good_id, serial, crypto from codes where good_id is not null),
a_match as (select d.reply_id, d.pos, d.result, d.received_at, l.code_id, l.good_id
            from a_dec d join goods g on g.gtin = d.gtin
            join a_ledger l on l.good_id = g.good_id and l.serial = d.serial and l.crypto = d.crypto
            where d.reason is null),
refused as (select code_id, good_id, count(*) filter (where result <> 'ok') as n_refusals,
                   first(result order by received_at desc, result asc) filter (where result <> 'ok') as last_result
            from a_match group by code_id, good_id
            having count(*) filter (where result = 'ok') = 0 and count(*) filter (where result <> 'ok') > 0)"""


VALID_PENDING = """
valid as (select distinct c.code_id, c.good_id, g.gtin, c.serial, c.crypto, c.prod_date, c.codetype
          from codes c join goods g on g.good_id = c.good_id
          where c.prod_date is not null and c.sended_to_gate is null and g.upload_codes
            and g.gtin is not null and c.codetype is not null)"""
