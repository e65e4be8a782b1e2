SELECT * EXCLUDE (market_choice, grain) FROM funnel_all_selections WHERE market_choice = '*' AND grain = 'week'
