SELECT choice, choice_order FROM selector_values WHERE selector = 'trip_market'
