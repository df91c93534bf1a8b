FROM {{clean_payments}}
