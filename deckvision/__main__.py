from deckvision.cli import main

main()
