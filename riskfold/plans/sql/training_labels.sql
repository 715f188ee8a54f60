SELECT SK_ID_CURR, TARGET FROM application_train
