SELECT SK_ID_PREV, SK_ID_CURR, nullif(DAYS_FIRST_DRAWING, 365243) AS DAYS_FIRST_DRAWING,
  nullif(DAYS_FIRST_DUE, 365243) AS DAYS_FIRST_DUE, nullif(DAYS_LAST_DUE_1ST_VERSION, 365243) AS DAYS_LAST_DUE_1ST_VERSION,
  nullif(DAYS_LAST_DUE, 365243) AS DAYS_LAST_DUE, nullif(DAYS_TERMINATION, 365243) AS DAYS_TERMINATION
FROM previous_application
