epoch_us(delivered_at)
    >= epoch_us((invoice_month || '-01 14:00:00')::TIMESTAMP + INTERVAL 1 MONTH)
