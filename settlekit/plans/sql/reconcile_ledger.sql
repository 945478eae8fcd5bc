-- Every settlement once, and every transaction that pairs with none.
SELECT * EXCLUDE (place, payment_method) FROM ledger
