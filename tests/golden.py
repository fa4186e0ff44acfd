"""Hand-worked change logs with known results (made up for the tests).

Twelve purchases cover approval, refund, cancellation with a release date, a purchase that only
started, exact duplicates, a correction with a changed subsidiary, a late started event, missing
side rows, one id under two partitions, a release after the period, a NULL status and two
versions with one arrival time. Item ids differ from purchase ids so a join on the wrong key fails.
"""

PURCHASE_CSV = """purchase_id,buyer_id,prod_item_id,order_date,release_date,producer_id,purchase_partition,prod_item_partition,purchase_total_value,purchase_status,transaction_datetime,transaction_date
1,10001,101,2026-01-10,,1001,202601,202601,100.0,INICIADA,2026-01-10 09:00:00,2026-01-10
1,10001,101,2026-01-10,2026-01-11,1001,202601,202601,100.0,APROVADA,2026-01-10 09:10:00,2026-01-10
2,10002,102,2026-01-10,2026-01-11,1001,202601,202601,150.0,APROVADA,2026-01-10 10:10:00,2026-01-10
2,10002,102,2026-01-10,2026-01-11,1001,202601,202601,150.0,REEMBOLSADA,2026-01-10 10:20:00,2026-01-10
3,10003,103,2026-01-10,2026-01-11,1001,202601,202601,50.0,CANCELADA,2026-01-10 11:10:00,2026-01-10
4,10004,104,2026-01-10,,1001,202601,202601,50.0,INICIADA,2026-01-10 12:00:00,2026-01-10
5,10005,105,2026-01-10,2026-01-11,1002,202601,202601,200.0,APROVADA,2026-01-10 13:10:00,2026-01-10
5,10005,105,2026-01-10,2026-01-11,1002,202601,202601,200.0,APROVADA,2026-01-10 13:10:00,2026-01-10
6,10006,106,2026-01-11,2026-01-12,1002,202601,202601,50.0,APROVADA,2026-01-11 09:10:00,2026-01-11
6,10006,106,2026-01-11,2026-01-12,1002,202601,202601,300.0,APROVADA,2026-01-11 12:10:00,2026-01-11
7,10007,107,2026-01-11,2026-01-12,1003,202601,202601,250.0,APROVADA,2026-01-11 10:10:00,2026-01-11
7,10007,107,2026-01-11,,1003,202601,202601,250.0,INICIADA,2026-01-20 08:00:00,2026-01-20
8,10008,108,2026-01-11,2026-01-12,1003,202601,202601,100.0,APROVADA,2026-01-11 11:10:00,2026-01-11
9,10009,109,2026-01-30,2026-01-31,1004,202601,202601,50.0,APROVADA,2026-01-30 09:10:00,2026-01-30
9,10009,109,2026-01-30,2026-01-31,1004,202602,202601,50.0,APROVADA,2026-02-02 09:10:00,2026-02-02
10,10010,110,2026-01-30,2026-02-01,1005,202601,202601,100.0,APROVADA,2026-01-30 10:10:00,2026-01-30
11,10011,111,2026-01-11,2026-01-12,1005,202601,202601,50.0,,2026-01-11 13:10:00,2026-01-11
12,10012,112,2026-01-14,2026-01-15,1001,202601,202601,50.0,APROVADA,2026-01-14 09:10:00,2026-01-14
12,10012,112,2026-01-14,2026-01-15,1001,202601,202601,100.0,APROVADA,2026-01-14 09:10:00,2026-01-14
"""

PRODUCT_ITEM_CSV = """prod_item_id,prod_item_partition,product_id,item_quantity,purchase_value,transaction_datetime,transaction_date
101,202601,5001,2,50.0,2026-01-10 09:00:00,2026-01-10
102,202601,5002,3,50.0,2026-01-10 10:00:00,2026-01-10
103,202601,5003,1,50.0,2026-01-10 11:00:00,2026-01-10
104,202601,5004,1,50.0,2026-01-10 12:00:00,2026-01-10
105,202601,5011,4,50.0,2026-01-10 13:00:00,2026-01-10
105,202601,5011,4,50.0,2026-01-10 13:00:00,2026-01-10
106,202601,5012,1,50.0,2026-01-11 09:00:00,2026-01-11
106,202601,5012,6,50.0,2026-01-11 12:10:00,2026-01-11
107,202601,5016,5,50.0,2026-01-11 10:00:00,2026-01-11
109,202601,5021,1,50.0,2026-01-30 09:00:00,2026-01-30
110,202601,5025,2,50.0,2026-01-30 10:00:00,2026-01-30
111,202601,5025,1,50.0,2026-01-11 13:00:00,2026-01-11
112,202601,5005,2,50.0,2026-01-14 09:00:00,2026-01-14
"""

EXTRA_CSV = """purchase_id,purchase_partition,subsidiary,transaction_datetime,transaction_date
1,202601,nacional,2026-01-10 09:00:00,2026-01-10
2,202601,nacional,2026-01-10 10:00:00,2026-01-10
3,202601,nacional,2026-01-10 11:00:00,2026-01-10
4,202601,nacional,2026-01-10 12:00:00,2026-01-10
5,202601,internacional,2026-01-10 13:00:00,2026-01-10
5,202601,internacional,2026-01-10 13:00:00,2026-01-10
6,202601,internacional,2026-01-11 09:00:00,2026-01-11
6,202601,nacional,2026-01-11 12:10:00,2026-01-11
7,202601,nacional,2026-01-20 08:00:00,2026-01-20
9,202601,internacional,2026-01-30 09:00:00,2026-01-30
9,202602,internacional,2026-02-02 09:10:00,2026-02-02
10,202601,nacional,2026-01-30 10:00:00,2026-01-30
11,202601,nacional,2026-01-11 13:00:00,2026-01-11
12,202601,nacional,2026-01-14 09:00:00,2026-01-14
"""

PERIOD = ("2026-01-11", "2026-01-31")

# Expected gold rows: (date, subsidiary) -> GMV for the default rules, lifecycle order, the
# cross-partition reduction, and refunds excluded.
EXPECTED = [
    ("2026-01-11", "internacional", 200.0, 200.0, 200.0, 200.0),
    ("2026-01-11", "nacional", 250.0, 250.0, 250.0, 100.0),
    ("2026-01-12", "nacional", 300.0, 550.0, 300.0, 300.0),
    ("2026-01-12", None, 100.0, 100.0, 100.0, 100.0),
    ("2026-01-15", "nacional", 100.0, 100.0, 100.0, 100.0),
    ("2026-01-31", "internacional", 100.0, 100.0, 50.0, 100.0),
]
