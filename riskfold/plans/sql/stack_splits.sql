SELECT * EXCLUDE (split), split FROM (
  SELECT *, 'train' AS split FROM application_train
  UNION ALL BY NAME
  SELECT *, 'test' AS split FROM application_test)
