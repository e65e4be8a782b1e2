SELECT unnest(['day', 'week', 'month', 'year']) AS grain
