SELECT order_name, cancelled, hour, month, year, day_of_week, year_month,
  yearly_orders, monthly_orders, season, holiday_name, is_holiday, is_weekend, day_type, item_count FROM feats2
