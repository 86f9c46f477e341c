-- Daily sales ledger written directly in SQL (DuckDB dialect), used to check
-- the Spark job.  Tables are registered as views under their own names.
WITH
pay AS (
  SELECT snapshot_date, line_no,
         trim(Ticket_Number, E' \t') AS ticket,
         try_strptime(trim(Payment_Date, E' \t'),
                      ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y %I:%M:%S %p']) AS paid_at,
         coalesce(length(trim(Transaction_ID, E' \t')), 0) AS tlen,
         trim(Payment_Type_ID, E' \t') AS ptype,
         trim(Payment_Name_ID, E' \t') AS pname,
         trim(Processing_Status_ID, E' \t') AS pstatus,
         trim(Name, E' \t') AS pay_name,
         coalesce(try_cast(trim(Tendered_Amount, E' \t') AS DECIMAL(18,2)), 0) AS tend,
         coalesce(try_cast(trim(Change, E' \t') AS DECIMAL(18,2)), 0) AS chg,
         coalesce(try_cast(trim(Tip_Amount, E' \t') AS DECIMAL(18,2)), 0) AS tip,
         coalesce(trim(Tip_Paid, E' \t') = 'True', false) AS tip_paid
  FROM pos_payments
  WHERE snapshot_date BETWEEN DATE '2026-02-26' AND DATE '2026-05-11'
),
pay_d AS (
  SELECT *, CAST(paid_at AS DATE) AS bdate FROM pay
  WHERE CAST(paid_at AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-04-11'
),
pairs AS (SELECT DISTINCT snapshot_date, ticket, bdate FROM pay_d),
tk AS (
  SELECT snapshot_date, min(line_no) AS line_no, store, ticket, ex, nonex, ttype, tstatus, refund, created
  FROM (
    SELECT snapshot_date, line_no,
           trim(Store_ID, E' \t') AS store, trim(Ticket_Number, E' \t') AS ticket,
           coalesce(trim(Tax_Exempt, E' \t') = 'True', false) AS ex,
           coalesce(trim(Tax_Exempt, E' \t') = 'False', false) AS nonex,
           trim(Ticket_Type_ID, E' \t') AS ttype, trim(Status_ID, E' \t') AS tstatus,
           coalesce(trim(Refund, E' \t') = 'True', false) AS refund,
           trim(Creation_Date, E' \t') AS created
    FROM pos_tickets
    WHERE snapshot_date BETWEEN DATE '2026-02-26' AND DATE '2026-05-11'
  ) GROUP BY ALL
),
refunded AS (SELECT DISTINCT snapshot_date AS bdate, store, ticket FROM tk WHERE refund),
tk_attr AS (
  SELECT t.*, p.bdate FROM tk t JOIN pairs p USING (snapshot_date, ticket)
  WHERE NOT EXISTS (SELECT 1 FROM refunded r WHERE r.bdate = p.bdate AND r.store = t.store
                    AND r.ticket = t.ticket AND t.snapshot_date <> p.bdate)
),
flags AS (
  SELECT bdate, store, ticket,
         bool_or(ex) AS ex, bool_or(nonex) AS nonex,
         bool_or(coalesce(ttype = '8', false)) AS third,
         bool_or(coalesce(ttype IN ('1','7'), false)) AS t17,
         bool_or(coalesce(ttype IN ('1','2','3','4','6','7'), false)) AS instore,
         bool_or(coalesce(ttype = '5', false)) AS online,
         bool_or(coalesce(tstatus = '8', false)) AS gift,
         bool_or(coalesce(tstatus = '2', false)) AS cancelled,
         bool_or(refund) AS refund
  FROM tk_attr GROUP BY ALL
),
ln AS (
  SELECT snapshot_date, min(line_no) AS line_no, store, ticket, cat, tx, ntx, tot
  FROM (
    SELECT snapshot_date, line_no, trim(Store_ID, E' \t') AS store, trim(Ticket_Number, E' \t') AS ticket,
           trim(Category_ID, E' \t') AS cat,
           coalesce(try_cast(trim(Taxable_Amount, E' \t') AS DECIMAL(18,2)), 0) AS tx,
           coalesce(try_cast(trim(Non_Taxable_Amount, E' \t') AS DECIMAL(18,2)), 0) AS ntx,
           coalesce(try_cast(trim(Total, E' \t') AS DECIMAL(18,2)), 0) AS tot
    FROM pos_ticket_lines
    WHERE snapshot_date BETWEEN DATE '2026-02-26' AND DATE '2026-05-11'
  ) GROUP BY ALL
),
ln_attr AS (
  SELECT l.ticket, l.cat, l.tx, l.ntx, l.tot, p.bdate
  FROM ln l JOIN pairs p USING (snapshot_date, ticket)
  WHERE NOT EXISTS (SELECT 1 FROM refunded r WHERE r.bdate = p.bdate AND r.ticket = l.ticket
                    AND l.snapshot_date <> p.bdate)
),
ln_f AS (SELECT l.*, f.* EXCLUDE (bdate, ticket) FROM ln_attr l JOIN flags f USING (bdate, ticket)),
line_sums AS (
  SELECT bdate, store,
    sum(CASE WHEN nonex AND NOT cancelled AND cat = '1' THEN tx WHEN nonex AND NOT cancelled AND cat = '2' THEN -tx ELSE 0 END) AS subj,
    sum(CASE WHEN nonex AND NOT cancelled AND cat = '5' THEN tot ELSE 0 END) AS stax,
    sum(CASE WHEN NOT gift AND cat = '1' THEN ntx WHEN NOT gift AND cat = '2' THEN -ntx
             WHEN NOT gift AND cat = '7' THEN -tot ELSE 0 END) AS nontax,
    sum(CASE WHEN ex AND third AND cat = '1' THEN tx WHEN ex AND third AND cat = '2' THEN -tx ELSE 0 END) AS ex3,
    sum(CASE WHEN ex AND t17 AND cat = '1' THEN tx WHEN ex AND t17 AND cat = '2' THEN -tx ELSE 0 END) AS ex17,
    sum(CASE WHEN cat = '7' THEN tot ELSE 0 END) AS don
  FROM ln_f GROUP BY ALL
),
tend AS (
  SELECT p.*, f.store, f.online, f.instore, f.gift, f.cancelled, f.refund
  FROM pay_d p JOIN flags f ON f.bdate = p.bdate AND f.ticket = p.ticket
),
orefund AS (
  SELECT DISTINCT f.bdate, f.store, f.ticket FROM flags f
  WHERE f.refund AND f.online
    AND EXISTS (SELECT 1 FROM tend t WHERE t.bdate = f.bdate AND t.store = f.store AND t.ticket = f.ticket AND t.tlen = 32)
),
tend2 AS (
  SELECT t.*, (o.ticket IS NOT NULL) AS orf,
         (coalesce(t.ptype = '14', false) AND NOT t.gift AND o.ticket IS NULL) AS cardrow
  FROM tend t LEFT JOIN orefund o ON o.bdate = t.bdate AND o.store = t.store AND o.ticket = t.ticket
),
tend3 AS (
  SELECT *,
    count(*) FILTER (WHERE cardrow) OVER (PARTITION BY store, ticket, bdate) AS ncard
  FROM tend2
),
tend4 AS (
  SELECT *,
    cardrow AND coalesce(pstatus = '4' OR (pstatus = '2' AND ncard = 1), false) AS elig,
    (tlen = 4 OR (tlen = 6 AND tip_paid) OR (tlen = 32 AND instore)) AS shaped,
    (tlen = 4 OR tlen = 6 OR (tlen = 32 AND instore)) AS tipshape
  FROM tend3
),
tender_sums AS (
  SELECT bdate, store,
    sum(CASE WHEN cardrow AND elig AND shaped AND NOT cancelled THEN tend - chg + tip ELSE 0 END)
      + sum(CASE WHEN ptype = '14' AND gift THEN tend - chg ELSE 0 END) AS iscc,
    sum(CASE WHEN cardrow AND elig AND tipshape THEN tip ELSE 0 END) AS iscct,
    sum(CASE WHEN cardrow AND shaped AND pstatus = '9' THEN tend - chg + tip ELSE 0 END) AS disc,
    sum(CASE WHEN tlen = 32 AND online AND ptype = '14' AND (tip_paid OR orf) THEN tend + tip ELSE 0 END) AS occ,
    sum(CASE WHEN tlen = 32 AND online AND ptype IN ('14','3') AND tip_paid THEN tip ELSE 0 END) AS occt,
    sum(CASE WHEN ptype = '5' AND tlen = 6 THEN tend ELSE 0 END) AS gc,
    sum(CASE WHEN ptype = '5' AND tlen = 32 THEN tend + tip ELSE 0 END) AS ogc,
    sum(CASE WHEN ptype = '5' AND pname = '8' AND online THEN tip ELSE 0 END) AS ogct,
    sum(CASE WHEN gift THEN tend - chg ELSE 0 END) AS gcs,
    sum(CASE WHEN ptype = '7' THEN tend ELSE 0 END) AS house,
    sum(CASE WHEN ptype = '13' AND pay_name = '4001' THEN tend ELSE 0 END) AS uber,
    sum(CASE WHEN ptype = '13' AND pay_name = '4004' THEN tend ELSE 0 END) AS dd,
    sum(CASE WHEN ptype = '13' AND pay_name = '4003' THEN tend ELSE 0 END) AS gh,
    sum(CASE WHEN ptype = '13' AND pay_name IN ('74', '4022') THEN tend ELSE 0 END) AS ezc
  FROM tend4 GROUP BY ALL
),
dr AS (
  SELECT snapshot_date, line_no, trim(Store_ID, E' \t') AS store, trim(Transaction_ID, E' \t') AS tid,
         CAST(try_strptime(trim(Transaction_Date, E' \t'), '%Y-%m-%d %H:%M:%S') AS DATE) AS bdate,
         trim(Transaction_Type_Name, E' \t') AS typ, trim(Status, E' \t') AS st,
         coalesce(try_cast(trim(Amount, E' \t') AS DECIMAL(18,2)), 0) AS amt
  FROM pos_drawer
  WHERE snapshot_date BETWEEN DATE '2026-02-26' AND DATE '2026-05-11'
),
dr_d AS (SELECT * FROM dr WHERE bdate BETWEEN DATE '2026-03-01' AND DATE '2026-04-11'),
drawer_sums AS (
  SELECT d.bdate, d.store,
    sum(CASE WHEN d.typ = 'Payins' AND d.st = 'Inserted' THEN d.amt
             WHEN d.typ = 'Payins' AND d.st = 'Void' AND EXISTS (
               SELECT 1 FROM dr_d i WHERE i.store = d.store AND i.bdate = d.bdate AND i.typ = 'Payins'
                 AND i.st = 'Inserted' AND i.tid = d.tid) THEN -d.amt ELSE 0 END) AS payin,
    sum(CASE WHEN d.typ = 'Store Payout' AND d.st = 'Inserted' AND NOT EXISTS (
               SELECT 1 FROM dr_d v WHERE v.store = d.store AND v.bdate = d.bdate AND v.typ = 'Store Payout'
                 AND v.st = 'Void' AND v.tid = d.tid) THEN abs(d.amt) ELSE 0 END) AS payout
  FROM dr_d d GROUP BY ALL
),
reg AS (
  SELECT bdate, store, arg_max(amt, (snapshot_date, line_no)) AS regcount
  FROM dr_d WHERE typ = 'Register Audit' AND st IS DISTINCT FROM 'Void' GROUP BY ALL
),
jr AS (
  SELECT snapshot_date AS bdate, line_no, trim(Store_Number, E' \t') AS num,
         try_cast(trim(Amount, E' \t') AS DECIMAL(18,2)) AS amt,
         try_cast(nullif(regexp_extract(Comments, 'Over/Short:\s*(-?\d+(?:\.\d+)?)', 1), '') AS DECIMAL(18,2)) AS x
  FROM pos_journal
  WHERE trim(Action, E' \t') = 'Register Audit'
    AND snapshot_date BETWEEN DATE '2026-03-01' AND DATE '2026-04-11'
),
overshort AS (
  SELECT bdate, num, arg_max(x, line_no) AS os FROM jr
  WHERE x IS NOT NULL AND (amt IS NULL OR amt <> x) GROUP BY ALL
),
days AS (
  SELECT snapshot_date AS bdate, trim(Store_Number, E' \t') AS num,
         arg_min(trim(Store_ID, E' \t'), line_no) AS store
  FROM pos_stores
  WHERE snapshot_date BETWEEN DATE '2026-03-01' AND DATE '2026-04-11'
    AND coalesce(trim(Store_Number, E' \t'), '') <> ''
  GROUP BY ALL
),
cells AS (
  SELECT d.bdate, d.num, c.category, c.debit, c.credit FROM days d
  JOIN line_sums s ON s.bdate = d.bdate AND s.store = d.store
  CROSS JOIN LATERAL (VALUES
    ('Subject to Tax', 0, s.subj), ('Sales Tax', 0, s.stax),
    ('Non-Taxable Sales', CASE WHEN s.nontax < 0 THEN -s.nontax ELSE 0 END, CASE WHEN s.nontax < 0 THEN 0 ELSE s.nontax END),
    ('3rd Party Tax Exempt', 0, s.ex3), ('Tax Exempt', 0, s.ex17), ('Donation', 0, s.don)
  ) AS c(category, debit, credit)
  UNION ALL
  SELECT d.bdate, d.num, c.category, c.debit, c.credit FROM days d
  JOIN tender_sums s ON s.bdate = d.bdate AND s.store = d.store
  CROSS JOIN LATERAL (VALUES
    ('In-Store Credit Card', s.iscc, 0), ('In-Store Credit Card Tips', 0, s.iscct), ('Discarded CC', s.disc, 0),
    ('Online Credit card', s.occ, 0), ('Online Credit Card Tips', 0, s.occt), ('Gift Card', s.gc, 0),
    ('Online Gift Card', s.ogc, 0), ('Online Gift Card Tips', 0, s.ogct), ('Gift Card Sold', 0, s.gcs),
    ('House Account', s.house, 0), ('3rd Party - UberEats', s.uber, 0), ('3rd Party - DoorDash', s.dd, 0),
    ('3rd Party - GrubHub', s.gh, 0), ('3rd Party - EZ Cater', s.ezc, 0)
  ) AS c(category, debit, credit)
  UNION ALL
  SELECT d.bdate, d.num, c.category, c.debit, c.credit FROM days d
  JOIN drawer_sums s ON s.bdate = d.bdate AND s.store = d.store
  CROSS JOIN LATERAL (VALUES ('Payin', 0, s.payin), ('Payout', s.payout, 0)) AS c(category, debit, credit)
  UNION ALL
  SELECT d.bdate, d.num, 'Register Audit', r.regcount, 0 FROM days d
  JOIN reg r ON r.bdate = d.bdate AND r.store = d.store
  UNION ALL
  SELECT d.bdate, d.num, 'Cash Over/Short Adjustment',
         CASE WHEN o.os < 0 THEN -o.os ELSE 0 END, CASE WHEN o.os < 0 THEN 0 ELSE o.os END
  FROM days d JOIN overshort o ON o.bdate = d.bdate AND o.num = d.num
)
SELECT bdate AS business_date, num AS store_number, category,
       CAST(debit AS DECIMAL(18,2)) AS debit, CAST(credit AS DECIMAL(18,2)) AS credit
FROM cells
WHERE debit <> 0 OR credit <> 0
