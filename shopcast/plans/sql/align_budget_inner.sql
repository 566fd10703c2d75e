SELECT d.shop_id, d.date, d.subtotal, b.budget FROM dfill d JOIN budget_day b USING (shop_id, date)
